"""Byte-level BPE encoding and decoding of long texts by tree reduction.

A text is halved until the parts are short.  The parts are encoded, and
neighbours are joined: only tokens around the seam can change, so a window
there is encoded again.  It grows until it is bounded on both sides by a
place where a visible ASCII character is followed by ASCII white space (or by the
end of the part).  The split pattern never lets a match run across such a place
and never looks past it, so all tokens outside the window are final.  Decoding
concatenates the tokens' bytes, half by half.

Token ids are kept as little-endian unsigned 32-bit integers.  A NULL text
counts as empty and has no tokens.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from functools import lru_cache
from struct import pack

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

LEAF_CHARS = 1 << 14
FIRST_WINDOW = 16

# Encoded stretches of text remembered by a worker, and the longest of them.
REMEMBERED = 200_000
REMEMBERED_CHARS = 40

# Stretches that no match crosses: a word's letters (always a match's end), or anything
# else up to the next white space, each with the white space (Unicode) before it.
_WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# Most are words after one space or none, which the first part finds sooner.
STRETCHES = re.compile(rf" ?[^\W\d_]+|[{_WHITE}]*[^\W\d_]+|[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")

IDS = np.dtype("<u4")


class TreeCoder:
    """Encodes and decodes with the token ranks of a .tiktoken file's content."""

    def __init__(self, ranks_file: bytes, leaf_chars: int = LEAF_CHARS):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.leaf_chars = leaf_chars
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.starts_white = np.array([t[:1].isspace() for t in self.tokens])
        self.ends_visible = np.array([t[-1:].isascii() and t[-1:] > b" " and t[-1:] != b"\x7f" for t in self.tokens])
        self.known: dict[str, bytes] = {}

    def _encode_stretch(self, stretch: str) -> bytes:
        found = self.encoding.encode_ordinary(stretch)
        ids = pack(f"<{len(found)}I", *found)
        if len(stretch) <= REMEMBERED_CHARS:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[stretch] = ids
        return ids

    def _encode_leaf(self, text: str) -> bytes:
        known = self.known
        return b"".join([known.get(s) or self._encode_stretch(s) for s in STRETCHES.findall(text)])

    def _cuts(self, ids: np.ndarray) -> np.ndarray:
        """Positions before which no token depends on what follows, and the reverse."""
        return np.flatnonzero(self.ends_visible[ids[:-1]] & self.starts_white[ids[1:]]) + 1

    def join(self, left: bytes, right: bytes) -> bytes:
        """The ids of two neighbouring texts together."""
        a, b = np.frombuffer(left, IDS), np.frombuffer(right, IDS)
        window = FIRST_WINDOW
        while True:
            tail, head = a[-window:], b[:window]
            before, after = self._cuts(tail), self._cuts(head)
            if (len(before) or len(tail) == len(a)) and (len(after) or len(head) == len(b)):
                break
            window *= 2
        start = len(a) - len(tail) + before[-1] if len(before) else 0
        end = after[0] if len(after) else len(b)
        seam = self._encode_leaf((self.decode(a[start:].tobytes()) + self.decode(b[:end].tobytes())).decode())
        return a[:start].tobytes() + seam + b[end:].tobytes()

    def encode(self, text: str) -> bytes:
        if len(text) <= self.leaf_chars:
            return self._encode_leaf(text)
        middle = len(text) // 2
        return self.join(self.encode(text[:middle]), self.encode(text[middle:]))

    def decode(self, ids: bytes) -> bytes:
        if len(ids) <= self.leaf_chars * IDS.itemsize:
            return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, IDS).tolist()))
        middle = len(ids) // (2 * IDS.itemsize) * IDS.itemsize
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(maxsize=2)
def _coder(ranks_file: bytes) -> TreeCoder:
    """One coder per worker process and rank file."""
    return TreeCoder(ranks_file)


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """Content of a rank file, by default from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encoded(text: Column, ranks_file: bytes) -> Column:
    """A struct column: the ``ids`` of a text column, and ``decoded_sha256`` of what they decode to.

    One function does both, so that a task needs a single Python worker.
    """

    @F.pandas_udf(StructType([StructField("ids", BinaryType()), StructField("decoded_sha256", StringType())]))
    def encode(texts: pd.Series) -> pd.DataFrame:
        coder = _coder(ranks_file)
        ids = [coder.encode(t or "") for t in texts]
        digests = [hashlib.sha256(coder.decode(i)).hexdigest() for i in ids]
        return pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded_sha256": pd.Series(digests, dtype=object)})

    return encode.asNondeterministic()(text)


def decoded(ids: Column, ranks_file: bytes) -> Column:
    """A binary column with the bytes that ids stand for."""

    @F.pandas_udf(BinaryType())
    def decode(rows: pd.Series) -> pd.Series:
        coder = _coder(ranks_file)
        return pd.Series([coder.decode(ids or b"") for ids in rows], dtype=object)

    return decode(ids)


def encode_documents(docs: DataFrame, ranks_file: bytes) -> DataFrame:
    """``doc_id, n_tokens, ids, ids_sha256, decoded_sha256`` for every row of ``docs``."""
    rows = docs.select("doc_id", encoded(F.col("text"), ranks_file).alias("tokens")).select("doc_id", "tokens.*")
    size = (F.octet_length("ids") / IDS.itemsize).cast("bigint")
    return rows.select("doc_id", size.alias("n_tokens"), "ids", F.sha2("ids", 256).alias("ids_sha256"), "decoded_sha256")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every row of ``documents``."""
    return encode_documents(spark.read.parquet(f"{tables}/documents.parquet"), read_ranks()).drop("ids")
