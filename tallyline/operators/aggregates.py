"""Per-key and whole-table aggregates over keyed measures.

Keys are compared verbatim (binary string equality): no trimming, case
folding or Unicode normalization, so '000000012', '12' and '000000012 ' are
three keys.  Rows with a NULL key are dropped; NULL measures are skipped.  All
aggregates are algebraic, so Spark combines them map-side before the shuffle
and a key that holds a large share of the rows costs one partial row per map
task, not a hot reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.fields import finite_guard

NAN = float("nan")


def _keyed(df: DataFrame, key: str) -> DataFrame:
    """Rows with a non-null key, the key column named ``key``."""
    kept = df.filter(F.col(key).isNotNull())
    return kept if key == "key" else kept.withColumnRenamed(key, "key")


def sum_by_key(df: DataFrame, key: str = "key", value: str = "value", by: Sequence[str] = ()) -> DataFrame:
    """``key, total``: exact 64-bit sum of an integer measure per key; NULL when all are NULL."""
    keyed = _keyed(df, key)
    return keyed.groupBy(*by, "key").agg(F.sum(F.col(value).cast("bigint")).alias("total"))


def avg_by_key(df: DataFrame, key: str = "key", value: str = "value", by: Sequence[str] = ()) -> DataFrame:
    """``key, mean``: mean of the non-null measures per key, every row counted.

    Zeros, negative values and repeated rows all count; a key whose measures
    are all NULL gets a NULL mean.  ``by`` adds grouping columns in front (a
    file, a day) so that each group gets its own per-key means.
    """
    keyed = _keyed(df, key)
    return keyed.groupBy(*by, "key").agg(F.avg(F.col(value).cast("double")).alias("mean"))


def count_distinct_keys(df: DataFrame, key: str = "key") -> DataFrame:
    """``n_keys``: number of distinct non-null keys (the number of groups of ``avg_by_key``)."""
    return df.agg(F.count_distinct(F.col(key)).cast("bigint").alias("n_keys"))


def _mean_or_nan(mean: str) -> Column:
    return F.coalesce(F.avg(F.col(mean)), F.lit(NAN)).alias("mean")


def mean_of_means(means: DataFrame, mean: str = "mean", by: Sequence[str] = ()) -> DataFrame:
    """``mean``: the unweighted average of per-key means, each key weighted once.

    NULL means are skipped; with no means at all the result is NaN, as 0/0 in
    floating point.  With ``by`` there is one row per group instead.
    """
    return means.groupBy(*by).agg(_mean_or_nan(mean))


def truncated_total(df: DataFrame, value: str = "value", by: Sequence[str] = ()) -> DataFrame:
    """``total``: sum of floor(value) over non-null values, 0 when there are none.

    This is the parallel, order-independent form of a running total that
    drops the fraction of every row: 2.99 adds 2, 0.5 adds 0 and -0.5 adds -1.
    A NaN or infinite value fails the job.
    """
    floored = F.floor(finite_guard(value, "measure"))
    total = F.sum(floored)
    if not by:
        total = F.coalesce(total, F.lit(0))
    return df.groupBy(*by).agg(total.cast("bigint").alias("total"))
