"""Removal of long passages that occur more than once, by sorting suffixes around content-defined anchors.

A passage counts if its bytes also start anywhere else in the corpus.  Sorting every
suffix of a large corpus moves each text hundreds of times, so only some suffixes
are sorted: any two equal passages select the same anchor inside them (the gram of
smallest hash).  Anchors whose gram is unique are done.  For the others, the bytes
after the anchor and, read backwards, the bytes before it are sorted deep-shallow:
multikey quicksort down to a shallow depth, then a blind trie for what still ties.
The common prefixes of neighbours in both orders then tell, for every offset, which
passages around the anchors are equal, without comparing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codshield.llm.frames import with_fields

PASSAGE = 200
GRAM = 40
SHALLOW = 64
#: Anchors that a task sorts at a time, and anchors with one gram beyond which passages are counted by digest instead.
CHUNK = 40_000
CROWDED = 50_000
_KEY = 8
_SLICE = 2_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_POSITION = np.uint64((1 << 22) - 1)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = np.zeros(0, np.uint64), np.zeros(0, np.uint64)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of ``GRAM`` bytes."""
    global _UP, _DOWN
    if len(_UP) < len(data):
        _UP, _DOWN = _powers(_BASE, len(data)), _powers(_INVERSE, len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _UP[:len(data)], out=sums[1:])
    grams = (sums[GRAM:] - sums[:-GRAM]) * _DOWN[:len(data) - GRAM + 1]
    grams ^= grams >> np.uint64(31)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    return grams ^ (grams >> np.uint64(29))


def find_anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Positions and gram hashes of the anchors: in every passage, its gram of smallest hash, the first of equals."""
    places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    width = PASSAGE - GRAM + 1
    for start in range(0, len(text) - PASSAGE + 1, _SLICE):
        grams = gram_hashes(np.frombuffer(text, np.uint8, min(_SLICE + PASSAGE - 1, len(text) - start), start).astype(np.uint64))
        packed = (grams & ~_POSITION) | np.arange(len(grams), dtype=np.uint64)
        blocks = np.full(-(-len(packed) // width) * width, ~np.uint64(0))
        blocks[:len(packed)] = packed
        blocks = blocks.reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        n = len(grams) - width + 1
        at = (np.minimum(behind[:n], ahead[width - 1:width - 1 + n]) & _POSITION).astype(np.int64)
        at = at[np.r_[True, at[1:] != at[:-1]]]
        places.append(at + start)
        hashes.append(grams[at])
    at, first = np.unique(np.concatenate(places), return_index=True)
    return at, np.concatenate(hashes)[first]


def _shared(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle] == b[:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def trie_order(strings: list[bytes]) -> list[bytes]:
    """Distinct strings in order, by a blind trie: nodes know only where they branch, one comparison places a string."""
    root: bytes | tuple = strings[0]
    letter = lambda s, at: s[at] if at < len(s) else -1
    for s in strings[1:]:
        node = root
        while isinstance(node, tuple):
            at, children = node
            node = children.get(letter(s, at)) or next(iter(children.values()))
        at = _shared(s, node)
        known = node
        parent, node = None, root
        while isinstance(node, tuple) and node[0] < at:
            parent, node = node, node[1][letter(s, node[0])]
        if isinstance(node, tuple) and node[0] == at:
            node[1][letter(s, at)] = s
            continue
        branch = (at, {letter(known, at): node, letter(s, at): s})
        if parent is None:
            root = branch
        else:
            parent[1][letter(s, parent[0])] = branch
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack.extend(node[1][c] for c in sorted(node[1], reverse=True))
        else:
            out.append(node)
    return out


def deep_shallow_order(strings: list[bytes], shallow: int = SHALLOW) -> list[bytes]:
    """Distinct strings in order: multikey quicksort to depth ``shallow``, then blind tries."""
    out: list[bytes] = []
    stack = [(strings, 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) < 2:
            out += group
        elif depth >= shallow:
            out += trie_order(group)
        else:
            end = depth + _KEY
            pivot = group[len(group) // 2][depth:end]
            same = [s for s in group if s[depth:end] == pivot]
            if len(same) < len(group):
                stack.append(([s for s in group if s[depth:end] > pivot], depth))
            # Strings that end inside the key are equal as a whole, and strings are distinct, so at most one is.
            stack.append((same, end))
            if len(same) < len(group):
                stack.append(([s for s in group if s[depth:end] < pivot], depth))
    return out


def _ranked(strings: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Place of each string among the distinct ones in order, and what each of these shares with the one before."""
    ordered = deep_shallow_order(list(set(strings)))
    place = {s: i for i, s in enumerate(ordered)}
    matrix = np.frombuffer(b"".join(s.ljust(width, b"\0") for s in ordered), np.uint8).reshape(-1, width)
    lengths = np.array([len(s) for s in ordered])
    differ = matrix[1:] != matrix[:-1]
    first = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    return np.array([place[s] for s in strings]), np.r_[0, np.minimum(first, np.minimum(lengths[1:], lengths[:-1]))]


def repeated_around(before: list[bytes], after: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor, how far the repeated passages around it reach back at most and at least (-1: there is none).

    ``before`` holds the bytes before the anchor read backwards, ``after`` those from it on.
    """
    reach = PASSAGE - GRAM
    left, left_shared = _ranked(before, reach)
    right, right_shared = _ranked(after, PASSAGE)
    left_size, right_size = np.array([len(s) for s in before]), np.array([len(s) for s in after])
    most, least = np.full(len(before), -1), np.full(len(before), -1)
    for back in range(reach + 1):
        # Strings between which no neighbours share less are equal up to that depth.
        fits = np.flatnonzero((left_size >= back) & (right_size >= PASSAGE - back))
        kind = np.cumsum(left_shared < back)[left[fits]] * (len(after) + 1) + np.cumsum(right_shared < PASSAGE - back)[right[fits]]
        order = np.argsort(kind, kind="stable")
        equal = kind[order][1:] == kind[order][:-1]
        again = fits[order[np.r_[equal, False] | np.r_[False, equal]]]
        most[again] = back
        least[again[least[again] < 0]] = back
    return most, least


def merge_runs(spans: list[tuple[int, int]]) -> list[list[int]]:
    """The maximal runs that spans cover; those that touch are one."""
    runs: list[list[int]] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    return runs


def _keyed(text_col: str) -> list:
    data = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    return [F.unhex(F.md5(data)).alias("text_key"), data.alias("data")]


def find_repeats(df: DataFrame, text_col: str = "text") -> DataFrame:
    """For each distinct text, ``text_key, n_bytes, removed, kept``.

    ``removed`` lists the maximal runs (``start, end`` in bytes) covered by passages
    of ``PASSAGE`` bytes that also start anywhere else, in the same text too;
    ``kept`` is what remains.  A text that occurs twice repeats as a whole if it is
    long enough for a passage.
    """
    # Joins would add the same filter to their branches only, and the shuffle of the texts could not be shared.
    docs = df.select(*_keyed(text_col)).filter("text_key is not null")

    def anchors_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, data in zip(batch["text_key"], batch["data"], strict=True):
                at, grams = find_anchors(data.as_py())
                if len(at):
                    yield pa.RecordBatch.from_pydict({"text_key": pa.array([key.as_py()] * len(at), pa.binary()), "at": at,
                                                      "gram": grams.view(np.int64)})

    # Every branch below reads the same columns of this table, so that its one shuffle serves them all.
    texts = docs.groupBy("text_key").agg(F.first("data").alias("data"), F.count("*").alias("copies"))
    anchors = texts.mapInArrow(anchors_of, "text_key binary, at long, gram long")
    grams = anchors.groupBy("gram").agg(F.count("*").alias("n")).filter("n > 1")
    shared = anchors.join(grams, "gram").select("text_key", "at", (F.col("n") > CROWDED).alias("crowded"))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, data, at in zip(batch["text_key"], batch["data"], batch["anchors"].to_pylist(), strict=True):
                text = data.as_py()
                places: dict[tuple[bytes, bytes], list[int]] = {}
                for a in at:
                    places.setdefault((text[max(a - PASSAGE + GRAM, 0):a][::-1], text[a:a + PASSAGE]), []).append(a)
                # Where a text repeats itself, as in a run of one word, equal surroundings settle each other here.
                known = merge_runs([(a - len(b), a + len(c)) for (b, c), same in places.items() if len(same) > 1 for a in same])
                yield pa.RecordBatch.from_pydict({
                    "text_key": pa.array([key.as_py()] * (len(places) + len(known)), pa.binary()),
                    "at": [same[0] for same in places.values()] + [a for a, _ in known], "end": pa.array([None] * len(places) + [b for _, b in known], pa.int64()),
                    "before": [b for b, _ in places] + [b""] * len(known), "after": [c for _, c in places] + [b""] * len(known)})

    def around(crowded: bool) -> DataFrame:
        chosen = shared.filter(F.col("crowded") == crowded).groupBy("text_key").agg(F.collect_list("at").alias("anchors"))
        return texts.join(chosen, "text_key").mapInArrow(surroundings, "text_key binary, at long, end long, before binary, after binary")

    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def judge(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            undecided = rows["end"].is_null()
            yield from rows.filter(rows["end"].is_valid()).select(["text_key", "at", "end"]).rename_columns(["text_key", "start", "end"]).to_batches()
            rows = rows.filter(undecided)
            if not len(rows):
                return
            most, least = repeated_around(rows["before"].to_pylist(), rows["after"].to_pylist())
            hit = np.flatnonzero(most >= 0)
            at = rows["at"].to_numpy()[hit]
            yield pa.RecordBatch.from_arrays([rows["text_key"].take(hit).combine_chunks(), pa.array(at - most[hit]), pa.array(at - least[hit] + PASSAGE)],
                                             ["text_key", "start", "end"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= CHUNK:
                rows = pa.Table.from_batches(held)
                grams = rows["gram"].to_numpy()
                cut = int(np.searchsorted(grams, grams[-1]))  # the last gram may go on in the next batch
                if cut:
                    yield from judge(rows.slice(0, cut))
                    held = rows.slice(cut).to_batches()
        if held:
            yield from judge(pa.Table.from_batches(held))

    gram = F.when(F.col("end").isNull(), F.xxhash64(F.substring("after", 1, GRAM))).otherwise(F.xxhash64("text_key")).alias("gram")
    spans = around(crowded=False).select("*", gram).repartition("gram").sortWithinPartitions("gram") \
        .mapInArrow(sort_suffixes, "text_key binary, start long, end long")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, at, end, before, after in zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True):
                if end is not None:
                    yield pa.RecordBatch.from_pydict({"text_key": pa.array([key], pa.binary()), "at": [at], "end": [end], "digest": pa.array([None], pa.binary())})
                    continue
                text, first = before[::-1] + after, at - len(before)
                starts = range(min(len(before), len(text) - PASSAGE) + 1)
                yield pa.RecordBatch.from_pydict({
                    "text_key": pa.array([key] * len(starts), pa.binary()), "at": [first + i for i in starts], "end": [first + i + PASSAGE for i in starts],
                    "digest": pa.array([blake2b(text[i:i + PASSAGE], digest_size=16).digest() for i in starts], pa.binary())})

    # A gram at very many anchors, such as a licence line or the frame of table rows, would be too much for one task: its
    # anchors are dealt out one by one, since a single text can hold them all, and its passages by digest.
    passages = around(crowded=True).repartition("text_key", "at").mapInArrow(digests, "text_key binary, at long, end long, digest binary")
    place = F.xxhash64("text_key", "at")  # neighbouring anchors name the same passage
    twice = passages.filter("digest is not null").groupBy("digest").agg(F.min(place).alias("a"), F.max(place).alias("b")).filter("a <> b")
    often = passages.join(twice, "digest", "left_semi").select("text_key", "at", "end").union(passages.filter("digest is null").select("text_key", "at", "end"))
    covered = spans.union(often).groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    @F.arrow_udf("struct<removed: array<struct<start: long, end: long>>, kept: binary>")
    def cut(data: pa.Array, copies: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, n, found in zip(data, copies.to_pylist(), spans.to_pylist(), strict=True):
            text = text.as_py()
            whole = n > 1 and len(text) >= PASSAGE
            runs = merge_runs([(0, len(text))] if whole else [(s["start"], s["end"]) for s in found or ()])
            kept = b"".join(text[a:b] for a, b in zip([0, *(r[1] for r in runs)], [*(r[0] for r in runs), len(text)], strict=True))
            out.append({"removed": [{"start": a, "end": b} for a, b in runs], "kept": kept})
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.array(out, pa.struct([("removed", pa.list_(span)), ("kept", pa.binary())]))

    return texts.join(covered, "text_key", "left").select("text_key", F.octet_length("data").cast("long").alias("n_bytes"), cut("data", "copies", "spans").alias("r")) \
        .select("text_key", "n_bytes", "r.*")


def remove_repeats(df: DataFrame, text_col: str = "text", results: dict | None = None) -> DataFrame:
    """Append ``n_bytes``, ``removed`` and ``kept`` (see :func:`find_repeats`) to each row.

    ``results`` names other columns to derive from these before they are attached,
    so that kept texts need not travel.  Null and empty texts have nothing to
    remove; repeated rows are copies of one another; input columns named like the
    results are replaced.
    """
    found = find_repeats(df, text_col)
    results = results or {c: F.col(c) for c in ("n_bytes", "removed", "kept")}
    found = found.select(F.col("text_key").alias("_text_key"), F.struct(*[c.alias(n) for n, c in results.items()]).alias("_found"))
    keyed = df.withColumn("_text_key", _keyed(text_col)[0])
    return with_fields(keyed.join(found, "_text_key"), F.col("_found"), list(results)).drop("_text_key", "_found")
