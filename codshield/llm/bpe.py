"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codshield.llm.frames import with_fields

#: Split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space as the split pattern's ``\s`` sees it (Python's own ``\s`` also holds U+001C to U+001F).
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Runs this long are cut out, since the pattern's look-ahead backtracks through them on the native stack.
_LONG_SPACE = re.compile(f"[{_SPACE}]{{1000,}}")
#: The pattern never joins a character to white space after it, so a text may be cut here.
_SAFE_CUT = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")
_CHUNK = 50_000


@lru_cache(maxsize=4)
def _encoding(rank_file: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def safe_chunks(text: str, size: int = _CHUNK):
    """Cut ``text`` into pieces of about ``size`` characters that encode as they do inside the whole text."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str, size: int = _CHUNK) -> np.ndarray:
    """Ids of one text, equal to ``encode_ordinary`` of the whole text, in bounded memory per piece."""
    parts: list[np.ndarray] = []
    start = 0

    def plain(piece: str) -> None:
        parts.extend(np.array(encoding.encode_ordinary(chunk), "<u4") for chunk in safe_chunks(piece, size))

    for run in _LONG_SPACE.finditer(text) if len(text) >= 1000 else ():
        # The last space of a run belongs to the word after it, the others are one match.
        end = run.end() if run.end() == len(text) else run.end() - 1
        plain(text[start:run.start()])
        parts.append(np.array(encoding._encode_single_piece(text[run.start():end]), "<u4"))
        start = end
    plain(text[start:])
    return np.concatenate(parts) if len(parts) > 1 else parts[0]


def _read_ranks(df: DataFrame, rank_file: str):
    """The rank file (under a megabyte, fixed per vocabulary) reaches executors as a broadcast value."""
    with open(rank_file, "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode(df: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """Append ``token_ids`` and ``n_tokens`` for the whole text of each row.

    ``token_ids`` is a binary of little-endian unsigned 32-bit integers, the form
    that trainers map into memory.  Special tokens in a text are ordinary text.
    A null or empty text has no tokens; repeated rows get equal ids; input columns
    named like the results are replaced.
    """
    ranks = _read_ranks(df, rank_file)

    @F.arrow_udf("binary")
    def ids_of(texts: pa.Array) -> pa.Array:
        encoding = _encoding(ranks.value)
        return pa.array((encode_text(encoding, t.as_py() or "").tobytes() for t in texts), pa.binary())

    out = with_fields(df, F.struct(ids_of(F.col(text_col)).alias("token_ids")), ["token_ids"])
    return with_fields(out, F.struct((F.octet_length("token_ids") / 4).cast("long").alias("n_tokens")), ["n_tokens"])


def decode(df: DataFrame, rank_file: str, ids_col: str = "token_ids") -> DataFrame:
    """Append ``decoded``: the raw bytes of the ids in ``ids_col`` (null: null), not forced into valid UTF-8.

    An id outside the vocabulary is an error.
    """
    ranks = _read_ranks(df, rank_file)

    @F.arrow_udf("binary")
    def bytes_of(ids: pa.Array) -> pa.Array:
        encoding = _encoding(ranks.value)
        return pa.array((None if x.as_py() is None else encoding.decode_bytes(np.frombuffer(x.as_py(), "<u4").tolist())
                         for x in ids), pa.binary())

    return with_fields(df, F.struct(bytes_of(F.col(ids_col)).alias("decoded")), ["decoded"])
