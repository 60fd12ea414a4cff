"""Mix sources to target weights by hash thresholds.

Each source gets a target number of words.  A target that holds k whole times a
source's words takes every document k times, and the remainder is filled by the
documents whose id hashes below the source's threshold.  The threshold comes
from histograms: words are summed by source and hash bucket, the bucket in which
the remainder ends is found, and only that bucket is divided again, until one
hash is left.  No rows are sorted, and each decision depends on the document's
id alone, so reruns agree.

The size of a text is its number of words, cut at ASCII white space; a NULL
text has none.  A NULL source is a source of its own, last in order.  Rows with
equal ids share their fate; NULL ids count as equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.operators.ordering import with_global_position
from tallyline.shared import materialize

# Weights of the sources in code point order, repeating.
WEIGHTS = (3, 1, 2)
# The mix holds this many times all words; a source at most this many times its own.
TOTAL_SHARE = 1.5
MOST_REPEATS = 2

HASH_BITS = 60
BUCKET_BITS = 12


def word_total(text: Column) -> Column:
    """Number of words of a text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def id_hash(doc_id: str = "doc_id") -> Column:
    """A hash of the id in [0, 2**HASH_BITS)."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    What a source cannot take because of its limit is shared anew among the
    others by weight until no source is above its limit.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("unnamed", F.col("source").isNull())
    sources = with_global_position(sources, ["unnamed", "source"])
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("pos") - 1) % len(weights) + 1).cast("int"))
    sources = materialize(sources.select("source", "source_size", weight.alias("weight")), "sources")
    limit, per_weight = MOST_REPEATS * F.col("source_size"), 0.0
    while True:
        full = limit < F.col("weight") * F.lit(per_weight)
        row = sources.agg(
            F.sum("source_size").alias("words"), F.sum(F.when(full, limit).otherwise(0)).alias("fixed"),
            F.sum(F.when(full, 0).otherwise(F.col("weight"))).alias("weights"),
        ).first()
        if not row.words or not row.weights:
            break
        share = (TOTAL_SHARE * row.words - row.fixed) / row.weights
        if share <= per_weight:
            break
        per_weight = share
    return sources.select("source", "source_size", F.least(limit.cast("double"), F.col("weight") * F.lit(per_weight)).alias("target"))


def plan_mix(sizes: DataFrame) -> DataFrame:
    """Per source ``source_size, target``, ``copies`` of every document and ``cut``.

    ``sizes`` has ``source, size, hash``, and must be a written table.
    Documents with ``hash < cut`` are taken once more than ``copies``.
    """
    targets = source_targets(sizes)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = materialize(targets.withColumn("copies", copies), "targets")
    open_need = F.col("target") - F.col("copies") * F.col("source_size")
    edge = targets.select(F.col("source").alias("of"), open_need.alias("need"), F.lit(0).cast("long").alias("low"))
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        inside = (F.col("hash") >= F.col("low")) & (F.col("hash") < F.col("low") + (1 << shift + BUCKET_BITS))
        bucket = F.shiftright("hash", shift)
        words = (
            sizes.join(edge, sizes["source"].eqNullSafe(edge["of"])).filter(inside)
            .groupBy("of", "need", bucket.alias("bucket"))
            .agg(F.sum("size").alias("words"), F.min("hash").alias("least"), F.max("hash").alias("most"))
        )
        before = F.sum("words").over(Window.partitionBy("of").orderBy("bucket")) - F.col("words")
        ends_here = (F.col("before") < F.col("need")) & (F.col("before") + F.col("words") >= F.col("need"))
        edge = words.withColumn("before", before).filter(ends_here)
        edge = edge.select("of", (F.col("need") - F.col("before")).alias("need"), F.shiftleft("bucket", shift).alias("low"), "least", "most", "words")
        edge = materialize(edge, "thresholds")
        if edge.filter("least < most").isEmpty():
            break
        edge = edge.select("of", "need", "low")
    # The document at the threshold is taken if that comes nearer to the target.
    cut = F.col("least") + F.when(2 * F.col("need") >= F.col("words"), 1).otherwise(0)
    cuts = edge.select("of", cut.alias("cut"))
    plan = targets.join(cuts, targets["source"].eqNullSafe(cuts["of"]), "left")
    return materialize(plan.select("source", "source_size", "target", "copies", F.coalesce("cut", F.lit(0)).alias("cut")), "mix")


def _measured(docs: DataFrame) -> DataFrame:
    sizes = docs.select("doc_id", "source", word_total(F.col("text")).alias("size"), id_hash().alias("hash"))
    return materialize(sizes, "sizes")


def _times(plan: DataFrame, doc_hash: Column) -> Column:
    return (plan["copies"] + F.when(doc_hash < plan["cut"], 1).otherwise(0)).cast("int")


def mix_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every row of ``docs``."""
    sizes = _measured(docs)
    plan = plan_mix(sizes)
    rows = sizes.join(plan, sizes["source"].eqNullSafe(plan["source"]))
    taken = (F.col("size") * _times(plan, F.col("hash"))).alias("taken")
    return rows.select("doc_id", "size", "source_size", "target", taken)


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, from not at all to twice."""
    plan = plan_mix(_measured(docs))
    times = _times(plan, id_hash("doc_id"))
    rows = docs.select("doc_id", "source", F.struct("*").alias("row"))
    taken = rows.join(plan, rows["source"].eqNullSafe(plan["source"])).withColumn("times", times)
    return taken.filter("times > 0").select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words taken of every row of ``documents``."""
    return mix_sizes(spark.read.parquet(f"{tables}/documents.parquet"))
