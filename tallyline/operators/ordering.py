"""Global order and 1-based positions without funnelling rows into one task.

Strings sort by their UTF-8 bytes, a shorter prefix first ('1' < '10' < '2',
a leading space before digits, full-width digits after all ASCII), which is
Spark's binary string order.  A position over a global order is computed the
way a distributed sort would: range-partition and sort, count the rows of
each partition, and add the counts of the partitions before it.  Only the
per-partition counts (one row per partition) are ever brought together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.shared import materialize


def number_groups_in_order(tagged: DataFrame, group: Sequence[str], pos: str = "pos") -> DataFrame:
    """Add ``pos`` = 1-based position over (``group`` order, ``_rid`` order).

    ``tagged`` carries ``_rid``, a row id that is consecutive within each
    group (as ``monotonically_increasing_id`` is within one task's slice of
    rows), and must be deterministic on re-read (a written table or files).
    The offsets table has one row per group.
    """
    stats = tagged.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
    before = Window.orderBy(*group).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(*group, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    numbered = tagged.join(offsets, list(group))
    position = (F.col("_before") + F.col("_rid") - F.col("_first") + F.lit(1)).cast("bigint")
    return numbered.withColumn(pos, position).drop("_before", "_first", "_rid", *group)


def with_global_position(df: DataFrame, order: Sequence[str], pos: str = "pos") -> DataFrame:
    """``df`` plus ``pos``, its 1-based rank in ascending ``order`` (ties broken arbitrarily).

    The sorted rows are written once to the shared folder so that partition
    ids and row ids are fixed before the offsets are computed from them.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ordered.withColumn("_part", F.spark_partition_id()).withColumn("_rid", F.monotonically_increasing_id())
    return number_groups_in_order(materialize(tagged, "ordered"), ["_part"], pos)


def sort_by_text_key(df: DataFrame, key: str = "key") -> DataFrame:
    """``key, pos``: each distinct non-null key with its rank in byte order."""
    keys = df.select(F.col(key).alias("key")).filter(F.col("key").isNotNull()).distinct()
    return with_global_position(keys, ["key"]).select("key", "pos")
