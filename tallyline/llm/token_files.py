"""Token ids on disk: compressed one document at a time, with a shared dictionary.

A folder of token files holds two Parquet tables.  ``dictionary`` has one row, the
zstandard dictionary and its SHA-256.  ``blocks`` has one row for up to
``BLOCK_BYTES`` of documents: their ids, the number of tokens and the offset of each,
and ``frames``, the documents' frames end to end.  Its first and last id let a reader that
wants a few documents skip all other blocks.  A frame is a document's ids as
little-endian unsigned 32-bit integers, compressed on its own, so a short document
is read by decompressing its frame alone.  Blocks name the hash of the dictionary
they need; reading with another one is an error.

Documents lie in ascending order of ``doc_id`` (NULL first), and each ends with
an end id.  A NULL or empty text is stored as the end id alone.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from operator import or_
from struct import pack

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.byte_bpe import IDS, REMEMBERED_CHARS, STRETCHES
from tallyline.shared import fresh_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
BLOCK_BYTES = 1 << 20
# Parquet skips whole row groups, so these hold few blocks.
ROW_GROUP_BYTES = 4 << 20
# Up to so many documents are looked up by a filter for each.
FILTERED_IDS = 100

# Encoded stretches of text remembered by a worker.
REMEMBERED = 600_000

# Words that the split pattern never divides, with the space before them.
LATIN_WORD = re.compile("[ ]?[A-Za-zÀ-ÖØ-öø-ʯ]+")

# Byte-level vocabularies write each byte as a visible character: itself, or one from U+0100 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_CHARACTERS = {byte: 0x100 + i for i, byte in enumerate(b for b in range(0x100) if b not in _VISIBLE)}

# The dictionary is trained on about this many documents, drawn by row
# whatever their ids, and never on more than twice as many; of each, on the first characters.
SAMPLE_DOCUMENTS = 1000
SAMPLE_CHARS = 10_000
DICTIONARY_BYTES = 64 << 10

BLOCKS = (
    "dictionary_sha256 string, first_id bigint, last_id bigint, tokens_before bigint, tokens bigint, doc_ids array<bigint>, "
    "doc_tokens array<bigint>, offsets array<bigint>, frames binary"
)


class TextEncoder(dict):
    """Encodes with a tokenizer file's content; holds the ids of short stretches of text once they are met."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_file)
        self.model_ids = self.tokenizer.model.tokenize
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.keeps_words = self.tokenizer.normalizer is None and not any(map(LATIN_WORD.fullmatch, added))

    def __missing__(self, stretch: str) -> bytes:
        if self.keeps_words and LATIN_WORD.fullmatch(stretch):  # nothing to split, so the model can take it as it is
            word = stretch.replace(" ", "Ġ") if stretch.isascii() else stretch.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            found = [token.id for token in self.model_ids(word)]
        else:
            found = self.tokenizer.encode(stretch, add_special_tokens=False).ids
        ids = pack(f"<{len(found)}I", *found)
        if len(stretch) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[stretch] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text``; no token spans two of its stretches."""
        return b"".join(map(self.__getitem__, STRETCHES.findall(text)))


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> TextEncoder:
    return TextEncoder(tokenizer_file)


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """Content of a tokenizer file, by default from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def train_dictionary(docs: DataFrame, tokenizer_file: str) -> bytes:
    """A dictionary from the ids of a bounded sample; empty for an empty table."""
    n = docs.count()
    sample = docs.filter("text != ''")
    if n > SAMPLE_DOCUMENTS:
        sample = sample.sample(fraction=SAMPLE_DOCUMENTS / n, seed=1).limit(2 * SAMPLE_DOCUMENTS)
    texts = sorted(row[0] for row in sample.select(F.left("text", F.lit(SAMPLE_CHARS))).collect())
    ids = [_encoder(tokenizer_file).encode(text) for text in texts]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, ids).as_bytes()
    except zstandard.ZstdError:  # too little to train on: the samples themselves serve
        return b"".join(ids)[:DICTIONARY_BYTES]


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Write the ids of ``docs`` (``doc_id, text``) as token files into the new ``folder``."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    dictionary = train_dictionary(docs, tokenizer_file)
    digest = hashlib.sha256(dictionary).hexdigest()
    end = np.array([end_id], IDS).tobytes()

    def pack_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer_file)
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        before = size = 0
        doc_ids, doc_tokens, offsets, frames = [], [], [], []

        def block() -> pd.DataFrame:
            known = [doc_id for doc_id in doc_ids if doc_id is not None] or [None]
            row = digest, known[0], known[-1], before, sum(doc_tokens), list(doc_ids), list(doc_tokens), list(offsets), b"".join(frames)
            return pd.DataFrame([row], columns=[field.split()[0] for field in BLOCKS.split(", ")], dtype=object)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("object"), batch["text"]):
                ids = encoder.encode(text or "") + end
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                doc_tokens.append(len(ids) // IDS.itemsize)
                offsets.append(size)
                frames.append(compressor.compress(ids))
                size += len(frames[-1])
                if size >= BLOCK_BYTES:
                    yield block()
                    before, size = before + sum(doc_tokens), 0
                    for column in (doc_ids, doc_tokens, offsets, frames):
                        column.clear()
        if doc_ids:
            yield block()

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    blocks = ordered.mapInPandas(pack_documents, BLOCKS).withColumn("part", F.spark_partition_id())
    blocks.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(f"{folder}/blocks")
    spark.createDataFrame([(digest, bytearray(dictionary))], "sha256 string, dictionary binary").write.parquet(f"{folder}/dictionary")


def read_tokens(spark: SparkSession, folder: str, only: list[int] | None = None) -> DataFrame:
    """``doc_id, start, ids`` of the documents in ``folder``, or of those with an id in ``only``.

    ``start`` is the number of ids in all documents before this one.
    """
    stored = spark.read.parquet(f"{folder}/dictionary").first()
    digest, dictionary = stored["sha256"], bytes(stored["dictionary"])
    blocks = spark.read.parquet(f"{folder}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("parts_before"))
    if only:
        ranges = [(i, i) for i in only] if len(only) <= FILTERED_IDS else [(min(only), max(only))]
        blocks = blocks.filter(reduce(or_, [(F.col("first_id") <= last) & (F.col("last_id") >= first) for first, last in ranges]))
    if only is not None:
        blocks = blocks.filter(F.arrays_overlap("doc_ids", F.array(*map(F.lit, only)).cast("array<bigint>")))
    wanted = None if only is None else set(only)

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if hashlib.sha256(dictionary).hexdigest() != digest:
            raise ValueError("the dictionary is damaged")
        expander = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for row in batch.itertuples():
                if row.dictionary_sha256 != digest:
                    raise ValueError(f"block needs dictionary {row.dictionary_sha256}, the folder has {digest}")
                starts = row.parts_before + row.tokens_before + np.cumsum(row.doc_tokens) - row.doc_tokens
                ends = [*row.offsets[1:], len(row.frames)]
                found = [
                    (doc_id, start, expander.decompress(row.frames[a:b]))
                    for doc_id, start, a, b in zip(row.doc_ids, starts, row.offsets, ends)
                    if wanted is None or doc_id in wanted
                ]
                out = pd.DataFrame(found, columns=["doc_id", "start", "ids"])
                yield out.assign(doc_id=pd.array([None if pd.isna(i) else int(i) for i in out["doc_id"]], "Int64"))

    return blocks.join(parts, "part").mapInPandas(unpack, "doc_id bigint, start bigint, ids binary")


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write every row of ``documents`` to token files and describe what they hold."""
    folder = fresh_path(spark, "token-files")
    write_tokens(spark.read.parquet(f"{tables}/documents.parquet"), folder, read_tokenizer())
    tokens = (F.octet_length("ids") / IDS.itemsize).cast("bigint")
    return read_tokens(spark, folder).select("doc_id", "start", tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
