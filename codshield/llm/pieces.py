"""SentencePiece BPE encoding and decoding with a local model, many words at a time.

The model's own library normalises and decodes.  Encoding runs on flat arrays: the
words of many texts lie side by side as symbol numbers, every round finds the best
pair of each word and merges it everywhere at once, and words without a pair left
are taken out, until none remains.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codshield.llm.frames import with_fields

#: Stands for a space in pieces.
SPACE = "▁"
#: Characters handled together, and how many words and characters are remembered between texts.
_GROUP = 1_000_000
_KNOWN_WORDS = 500_000
_KNOWN_CHARS = 20_000_000
_NO_PAIR = np.iinfo(np.int64).max
#: Unbroken runs of more symbols merge one pair after the other.
_LONG_RUN = 256


def _word_pattern(pairs: set[str]) -> re.Pattern:
    """Finds the parts of a text that no piece joins, from the ``pairs`` of neighbours in pieces.

    A part is a run of characters that pieces link, directly or through others, or of those
    that they don't, with the spaces before it.  So a word and the marks after it are
    remembered apart.
    """
    if any(a != SPACE and b == SPACE for a, b in pairs):
        return re.compile(".+", re.DOTALL)
    groups: list[set[str]] = []
    for pair in map(set, pairs):
        if SPACE not in pair:
            groups = [g for g in groups if not g & pair] + [pair.union(*(g for g in groups if g & pair))]
    classes = ["".join(map(re.escape, sorted(g))) for g in sorted(groups, key=len, reverse=True)]
    runs = "|".join([*(f"[{c}]+" for c in classes), f"[^{SPACE}{''.join(classes)}]+"])
    return re.compile(f"{SPACE}*(?:{runs})|{SPACE}+")


class PieceEncoder:
    """Encodes words by the merges of a BPE model with byte fallback and without pieces defined by its user."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib = self.library
        self.size = lib.vocab_size()
        ids = {lib.id_to_piece(i): i for i in range(self.size)
               if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))}
        self.bytes = np.array([lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        if not all(lib.is_byte(int(i)) for i in self.bytes):
            raise ValueError("the model has no byte fallback")
        # A character that is no piece is the symbol ``size`` + its code point.
        self.symbols = self.size + np.arange(0x110000)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        self.base = self.size + 0x110000
        order = {score: place for place, score in enumerate(sorted({lib.get_score(i) for i in ids.values()}, reverse=True))}
        symbol = lambda part: ids.get(part, self.size + ord(part) if len(part) == 1 else None)
        self.joins = {symbol(p[:cut]) * self.base + symbol(p[cut:]): (order[lib.get_score(i)], i) for p, i in ids.items()
                 for cut in range(1, len(p)) if symbol(p[:cut]) is not None and symbol(p[cut:]) is not None}
        self.pairs = np.array(sorted(self.joins), np.int64)
        self.ranks, self.merged = np.array([self.joins[k] for k in self.pairs.tolist()], np.int64).T.copy()
        # Pieces that some longer piece made from them beats or equals in rank.
        own = {i: order[lib.get_score(i)] for i in ids.values()}
        self.beaten = np.zeros(self.size, bool)
        for key, (rank, _) in self.joins.items():
            for part in divmod(key, self.base):
                if rank <= own.get(part, -1):
                    self.beaten[part] = True
        # Neighbours that no piece holds are never joined, so long words are cut between them.
        inside = {ord(a) * 0x110000 + ord(b) for p in ids for a, b in zip(p, p[1:])}
        self.neighbours = np.array(sorted(inside), np.int64)
        self.word = _word_pattern({a + b for p in ids for a, b in zip(p, p[1:])})
        self.known: dict[str, bytes] = {}
        self.known_chars = 0

    def _rank_pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair of symbols (the lower merges first) and the piece that it becomes."""
        key = left * self.base + right
        place = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[place] == key, self.ranks[place], _NO_PAIR), self.merged[place]

    def _rank_neighbours(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``_rank_pairs`` of the symbols at these places and those after them in their words."""
        end = np.minimum(at + 1, len(symbols) - 1)
        ranks, pieces = self._rank_pairs(symbols[at], symbols[end])
        return np.where((end > at) & (word[end] == word[at]), ranks, _NO_PAIR), pieces

    def _merges_of_round(self, symbols: np.ndarray, word: np.ndarray, ranks: np.ndarray, lowest: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Places to merge in this round, which one merge at a time would merge next as well."""
        at = np.flatnonzero(ranks == lowest)
        follows = lambda at, gap: (np.diff(at, prepend=-9) == gap) & np.append(False, np.diff(word[at]) == 0)
        # Of overlapping pairs, as in aaaa, the leftmost merge.
        number = np.arange(len(at))
        at = at[(number - np.maximum.accumulate(np.where(follows(at, 1), 0, number))) % 2 == 0]
        # A merge that makes a better pair has to be followed up before the next merge in its word.
        better = self.beaten[pieces[at]]
        if not better.any():
            return at
        left = np.where(follows(at, 2), pieces[at - 2], symbols[at - 1])[better]
        place = at[better]
        new, end = pieces[place], np.minimum(place + 2, len(symbols) - 1)
        better[better] = ((self._rank_pairs(left, new)[0] <= ranks[place]) & (place > 0) & (word[place - 1] == word[place])
                          | (self._rank_pairs(new, symbols[end])[0] <= ranks[place]) & (end == place + 2) & (word[end] == word[place]))
        before = np.cumsum(better) - better
        first = np.searchsorted(word[at], word[at])
        return at[before == before[first]]

    def _merge_in_order(self, symbols: list[int]) -> list[int]:
        """One merge after the other, for very long unbroken runs, where a round may settle no more than one."""
        after, ahead = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        waiting: list[tuple[int, int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(symbols):
                join = self.joins.get(symbols[i] * self.base + symbols[after[i]])
                if join:
                    heappush(waiting, (join[0], i, symbols[i], symbols[after[i]], join[1]))

        for i in range(len(symbols)):
            offer(i)
        while waiting:
            _, i, left, right, piece = heappop(waiting)
            j = after[i]
            if symbols[i] != left or j == len(symbols) or symbols[j] != right:
                continue  # one of the two has merged otherwise since
            symbols[i], symbols[j], after[i] = piece, -1, after[j]
            if after[j] < len(symbols):
                ahead[after[j]] = i
            offer(ahead[i])
            offer(i)
        return [s for s in symbols if s >= 0]

    def merge_words(self, words: Sequence[str]) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit integers."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        joined = codes[:-1] * 0x110000 + codes[1:]
        place = np.minimum(np.searchsorted(self.neighbours, joined), len(self.neighbours) - 1)
        apart = (self.neighbours[place] != joined) | (np.diff(owner) != 0)
        word = np.append(0, np.cumsum(apart))
        owners = owner[np.append(True, apart)]
        symbols = self.symbols[codes]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        lengths = np.bincount(word)
        for run in np.flatnonzero(lengths > _LONG_RUN).tolist():
            start, end = np.searchsorted(word, [run, run + 1])
            merged = np.array(self._merge_in_order(symbols[start:end].tolist()))
            done.append((np.full(len(merged), run), merged))
        short = (lengths <= _LONG_RUN)[word]
        symbols, word = symbols[short], word[short]
        ranks, pieces = self._rank_neighbours(symbols, word, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(word)))
            active = lowest < _NO_PAIR
            done.append((word[~active], symbols[~active]))
            symbols, word, ranks, pieces, lowest = (x[active] for x in (symbols, word, ranks, pieces, lowest))
            if len(symbols):
                at = self._merges_of_round(symbols, word, ranks, lowest, pieces)
                symbols[at] = pieces[at]
                keep = np.ones(len(symbols), bool)
                keep[at + 1] = False
                symbols, word, ranks, pieces = (x[keep] for x in (symbols, word, ranks, pieces))
                at -= np.arange(len(at))
                changed = np.concatenate([at, at[at > 0] - 1])
                ranks[changed], pieces[changed] = self._rank_neighbours(symbols, word, changed)
        word, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return self._ids(symbols[order], owners[word[order]], len(words))

    def _ids(self, symbols: np.ndarray, owner: np.ndarray, n_words: int) -> list[bytes]:
        """Ids of finished symbols, split by word; characters without a piece become their UTF-8 bytes."""
        unknown = np.flatnonzero(symbols >= self.size)
        if len(unknown):
            spelled = [chr(c).encode() for c in (symbols[unknown] - self.size).tolist()]
            times = np.ones(len(symbols), np.int64)
            times[unknown] = [len(s) for s in spelled]
            is_byte = np.repeat(symbols >= self.size, times)
            symbols, owner = np.repeat(symbols, times), np.repeat(owner, times)
            symbols[is_byte] = self.bytes[np.frombuffer(b"".join(spelled), np.uint8)]
        data = symbols.astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(owner, minlength=n_words))).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def _slices(self, texts: Sequence[str | None]) -> Iterator[tuple[int, list[str]]]:
        """Number of a text and words of it, at most a group's characters at once unless one word is longer."""
        for number, text in enumerate(texts):
            plain = self.library.normalize(text) if text else ""
            if len(plain) <= _GROUP:
                yield number, self.word.findall(plain)
                continue
            words, size = [], 0
            for match in self.word.finditer(plain):
                words.append(match[0])
                size += len(match[0])
                if size >= _GROUP:
                    yield number, words
                    words, size = [], 0
            yield number, words

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Ids of each text; null and empty texts have none."""
        found: list[list[bytes]] = [[] for _ in texts]
        group: list[tuple[int, list[str]]] = []

        def settle() -> None:
            new = list(set().union(*(words for _, words in group)).difference(self.known))
            if new:
                self.known.update(zip(new, self.merge_words(new)))
                self.known_chars += sum(map(len, new))
            for number, words in group:
                found[number].append(b"".join(map(self.known.__getitem__, words)))
            group.clear()
            if len(self.known) > _KNOWN_WORDS or self.known_chars > _KNOWN_CHARS:
                self.known, self.known_chars = {}, 0

        waiting = 0
        for number, words in self._slices(texts):
            group.append((number, words))
            waiting += len(words)
            if waiting >= _GROUP // 8:
                settle()
                waiting = 0
        settle()
        return [np.frombuffer(b"".join(parts), "<u4") for parts in found]


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def _read_model(df: DataFrame, model_file: str):
    """The model file (under a megabyte, fixed per vocabulary) reaches executors as a broadcast value."""
    with open(model_file, "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode(df: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """Append ``piece_ids`` (array of int) and ``n_pieces`` for the whole text of each row.

    The ids are those of the model's own library without begin and end ids.  A null or
    empty text has none; repeated rows get equal ids; input columns named like the
    results are replaced.
    """
    model = _read_model(df, model_file)

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        ids = _encoder(model.value).encode(texts.to_pylist())
        offsets = np.cumsum([0, *map(len, ids)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.empty(0, "<u4"), *ids]).astype(np.int32)))

    out = with_fields(df, F.struct(ids_of(F.col(text_col)).alias("piece_ids")), ["piece_ids"])
    return with_fields(out, F.struct(F.size("piece_ids").cast("long").alias("n_pieces")), ["n_pieces"])


def decode_lists(library: sentencepiece.SentencePieceProcessor, ids: pa.ListArray) -> pa.Array:
    """Text of each list of ids (null: null), cut from the flat values, since Arrow's lists make an object of each id."""
    flat, ends = ids.values.to_numpy(), ids.offsets.to_pylist()
    known = ids.is_valid().to_pylist()
    return pa.array((library.decode(flat[a:b].tolist()) if k else None for k, a, b in zip(known, ends, ends[1:])), pa.string())


def decode(df: DataFrame, model_file: str, ids_col: str = "piece_ids") -> DataFrame:
    """Append ``decoded``: the text of the ids in ``ids_col`` (null: null).  An id outside the vocabulary is an error."""
    model = _read_model(df, model_file)

    @F.arrow_udf("string")
    def text_of(ids: pa.Array) -> pa.Array:
        return decode_lists(_encoder(model.value).library, ids)

    return with_fields(df, F.struct(text_of(F.col(ids_col)).alias("decoded")), ["decoded"])
