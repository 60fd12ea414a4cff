"""Minutes late by class, month and weekday, with every subtotal."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.operators.parse import lines_with_class, lines_with_school_day, parse_tsv_measures
from tallyline.plans import read_table

DIMENSIONS = ["class_code", "month", "weekday"]
SUBTOTALS = [list(kept) for n in range(4) for kept in combinations(DIMENSIONS, n)]

# Equivalent SQL (DuckDB dialect); the tests compare the job with it.
LATENESS_CUBE_SQL = """
WITH lines AS (
  SELECT split_part(file, '/', 1) AS class_code, strptime(regexp_extract(file, '([0-9]{8})[^/]*$', 1), '%Y%m%d')::DATE AS day,
         split_part(line, chr(9), 1) AS key, CAST(trim(split_part(line, chr(9), 2), ' ') AS DOUBLE) AS late
  FROM late_lines
), parts AS (SELECT class_code, date_trunc('month', day)::DATE AS month, isodow(day)::INT AS weekday, key, late FROM lines),
means AS (
  SELECT class_code, month, weekday, grouping_id(class_code, month, weekday) AS level, avg(late) AS mean FROM parts
  GROUP BY GROUPING SETS ((class_code, month, weekday, key), (class_code, month, key), (class_code, weekday, key), (month, weekday, key),
                          (class_code, key), (month, key), (weekday, key), (key))
), a AS (SELECT level, class_code, month, weekday, avg(mean) AS mean FROM means GROUP BY ALL),
b AS (
  SELECT grouping_id(class_code, month, weekday) AS level, class_code, month, weekday, count(*) AS n_lines,
         quantile_disc(late, 0.5) AS median, quantile_disc(late, 0.95) AS p95
  FROM parts GROUP BY CUBE (class_code, month, weekday)
)
SELECT b.class_code, b.month, b.weekday, n_lines, mean, median, p95 FROM a JOIN b
ON a.level = b.level AND a.class_code IS NOT DISTINCT FROM b.class_code AND a.month IS NOT DISTINCT FROM b.month AND a.weekday IS NOT DISTINCT FROM b.weekday
"""


def _subtotals(cells: DataFrame, per: str, *sums) -> DataFrame:
    """``cells`` summed for every combination of the dimensions, each value of ``per`` apart."""
    sets = [[*kept, per] for kept in SUBTOTALS]
    return cells.groupingSets(sets, *DIMENSIONS, per).agg(F.grouping_id().alias("level"), *sums)


def lateness_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``class_code, month, weekday, n_lines, mean, median, p95`` for all lines of ``late_lines``.

    NULL in ``class_code``, ``month`` or ``weekday`` means all of them.  ``mean`` weighs each key once;
    ``median`` and ``p95`` are the smallest measures that half and 95% of the lines do not exceed.
    Lines are first summed per key and counted per measure within the smallest cells, so
    subtotals grow with those, not with the lines.  A malformed line fails the job.
    """
    lines = lines_with_school_day(lines_with_class(read_table(spark, tables_dir, "late_lines")))
    lines = lines.select(
        F.col("class").alias("class_code"), F.trunc("school_day", "month").alias("month"),
        (F.weekday("school_day") + 1).alias("weekday"), "line",
    )
    measures = parse_tsv_measures(lines, keep=DIMENSIONS)
    n = F.sum("n").alias("n")
    keys = measures.groupBy(*DIMENSIONS, "key").agg(F.sum("value").alias("sum"), F.count(F.lit(1)).alias("n"))
    means = _subtotals(keys, "key", F.sum("sum").alias("sum"), n).select("level", *DIMENSIONS, "n", (F.col("sum") / F.col("n")).alias("mean"))
    # Adding zero turns -0.0 into 0.0.
    values = measures.groupBy(*DIMENSIONS, (F.col("value") + 0.0).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("level", *DIMENSIONS)
    ranked = _subtotals(values, "value", n).withColumns({
        "below": F.sum("n").over(group.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)), "all": F.sum("n").over(group),
    })
    reached = lambda percent: F.when(100 * F.col("below") >= percent * F.col("all"), F.col("value"))
    measured = ranked.select("level", *DIMENSIONS, reached(50).alias("median"), reached(95).alias("p95"))
    rows = means.unionByName(measured, allowMissingColumns=True).groupBy("level", *DIMENSIONS)
    totals = rows.agg(F.sum("n").alias("n_lines"), F.avg("mean").alias("mean"), F.min("median").alias("median"), F.min("p95").alias("p95"))
    return totals.drop("level")
