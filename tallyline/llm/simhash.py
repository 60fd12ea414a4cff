"""Near-duplicate documents by SimHash fingerprints.

A text is lower-cased (A-Z only), cut into words at ASCII white space and into
shingles of consecutive words; the fingerprint takes, for each of 64 bits, the
majority over the shingles' hashes.  Documents whose fingerprints differ in at
most ``MAX_BITS`` = 3 bits are linked, and linked documents form groups.

Links are found by meeting in the middle.  Every distinct fingerprint emits all
variants within one flipped bit; two fingerprints at distance 1 or 2 share a
variant.  At distance 3 one side must reach out two bits.  Those two
fingerprints have opposite parity, and they agree on at least 3 of 6 blocks of
bits, so only odd fingerprints that share such blocks with an even one emit
two-bit variants, and only those that leave the shared blocks as they are.  At a variant, at most 65 distinct fingerprints lie
within one bit and 2016 at two, whatever the size of the data.  Each is linked
to one that lies within one bit, never to all others, and every link is checked.

NULL texts count as empty; texts without words share the fingerprint zero.
A row with a NULL ``doc_id`` gets the smallest id of its group as its
``component_id``, or NULL if the group has none.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tallyline.llm.components import smallest_reachable
from tallyline.shared import materialize

SHINGLE_WORDS = 3
SEED = 42
MAX_BITS = 3

# (first bit, bits) of the six blocks of a fingerprint.
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one UTF-8 text, as a signed integer."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, n = iter([b" ".join(words)]), 1
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
        n = len(words) - shingle_words + 1
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    ones = np.zeros(64, np.int64)
    for start in range(0, n, _HASHES_AT_ONCE):
        block = np.fromiter(hashes, np.dtype("<u8"), min(_HASHES_AT_ONCE, n - start))
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


@F.pandas_udf(LongType())
def _fingerprints(texts: pd.Series, shingle_words: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(t, k) for t, k in zip(texts, shingle_words)], dtype="int64")


def _distance(a: Column | str, b: Column | str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _bit(i: str) -> Column:
    return F.expr(f"shiftleft(1L, {i})")


def _one_bit_away(codes: DataFrame) -> DataFrame:
    """``fp, variant, near``: each fingerprint and its 64 one-bit variants."""
    masks = codes.select("fp", F.explode(F.expr("sequence(-1, 63)")).alias("i"))
    mask = F.when(F.col("i") >= 0, _bit("i")).otherwise(F.lit(0).cast("long"))
    return masks.select("fp", F.col("fp").bitwiseXOR(mask).alias("variant"), F.lit(True).alias("near"))


def _reaching_out(codes: DataFrame) -> DataFrame:
    """``fp, free``: odd fingerprints that agree with an even one on 3 of the 6 blocks, and the bits of the other 3."""
    keys, free = [], []
    for n, chosen in enumerate(combinations(BLOCKS, 3)):
        bits = [i for first, size in chosen for i in range(first, first + size)]
        mask = sum(1 << i for i in bits)
        kept = F.col("fp").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long"))
        keys.append(F.struct(F.lit(n).alias("n"), kept.alias("bits")))
        free.append(F.array(*[F.lit(i) for i in range(64) if i not in bits]))
    keyed = codes.select("fp", F.explode(F.array(*keys)).alias("key")).select("fp", "key.*")
    keyed = keyed.withColumn("odd", F.bit_count("fp") % 2 == 1)
    mixed = keyed.groupBy("n", "bits").agg(F.min("odd").alias("least"), F.max("odd").alias("most")).filter("least != most")
    met = keyed.filter("odd").join(mixed, ["n", "bits"], "left_semi")
    return met.select("fp", F.element_at(F.array(*free), F.col("n") + 1).alias("free"))


def _two_bits_away(codes: DataFrame) -> DataFrame:
    """``fp, variant, near``: variants of ``fp`` with two of its ``free`` bits flipped."""
    first = codes.select("fp", "free", F.posexplode("free").alias("at", "i"))
    both = first.select("fp", "i", F.explode(F.slice("free", F.col("at") + 2, F.size("free"))).alias("j"))
    mask = _bit("i").bitwiseOR(_bit("j"))
    return both.select("fp", F.col("fp").bitwiseXOR(mask).alias("variant"), F.lit(False).alias("near"))


def link_fingerprints(codes: DataFrame) -> DataFrame:
    """``a, b``: links that connect all distinct ``fp`` within ``MAX_BITS`` of each other."""
    variants = _one_bit_away(codes).unionByName(_two_bits_away(_reaching_out(codes)))
    centre = F.min(F.when(F.col("near"), F.col("fp"))).over(Window.partitionBy("variant"))
    met = variants.select("fp", centre.alias("centre")).filter("centre != fp")
    return met.filter(_distance("centre", "fp") <= MAX_BITS).select(F.col("centre").alias("a"), F.col("fp").alias("b")).distinct()


def _row_key() -> Column:
    """A digest of a row's id and text, the same for exact repeats only; never NULL."""
    return F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.coalesce(F.concat(F.lit(":"), "text"), F.lit(""))))


def _group_rows(docs: DataFrame, shingle_words: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id, fp`` of every row, and for every ``fp`` the ``first`` row of its group.

    ``first`` has the ``doc_id`` and ``key`` of the row with the smallest id, one without an id coming last.
    """
    prints = docs.select("doc_id", _row_key().alias("key"), _fingerprints(F.col("text").cast("binary"), F.lit(shingle_words)).alias("fp"))
    prints = materialize(prints, "fingerprints")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    codes = materialize(prints.groupBy("fp").agg(F.min(row).alias("first")), "codes")
    groups = smallest_reachable(link_fingerprints(codes.select("fp")), codes.select(F.col("fp").alias("node"), F.col("first").alias("value")))
    firsts = codes.join(groups.withColumnRenamed("node", "fp"), "fp", "left")
    return prints.select("doc_id", "fp"), materialize(firsts.select("fp", F.coalesce("smallest", "first").alias("first")), "groups")


def group_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp, component_id`` for every row of ``docs`` (``doc_id, text``)."""
    prints, firsts = _group_rows(docs, shingle_words)
    return prints.join(firsts, "fp").select("doc_id", "fp", F.col("first.doc_id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row of ``docs`` for each group: that with the smallest ``doc_id``.

    Rows count by their text, not their id: different texts under one id both
    stay, and rows without an id are grouped like any others.
    """
    firsts = _group_rows(docs, shingle_words)[1].select("first.key").distinct()
    rows = docs.select(_row_key().alias("key"), F.struct("*").alias("row"))
    return rows.join(firsts, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``documents``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    groups = group_near_duplicates(docs)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
