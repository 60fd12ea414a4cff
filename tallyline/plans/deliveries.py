"""What changed between repeated deliveries of a lateness file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.plans import read_table
from tallyline.shared import fresh_path

# Equivalent SQL (DuckDB dialect); the tests compare the job with it.
DELIVERY_CHANGES_SQL = """
WITH lines AS (SELECT DISTINCT file, ingested_at, line_no, line FROM late_lines),
deliveries AS (
  SELECT file, ingested_at, count(*) AS n_lines, lag(ingested_at) OVER (PARTITION BY file ORDER BY ingested_at) AS previous_at
  FROM lines GROUP BY file, ingested_at
), counts AS (SELECT file, ingested_at, line, count(*) AS n FROM lines GROUP BY ALL),
pairs AS (
  SELECT d.file, d.ingested_at, c.line, c.n AS here, 0 AS before FROM deliveries d JOIN counts c USING (file, ingested_at)
  UNION ALL
  SELECT d.file, d.ingested_at, c.line, 0, c.n FROM deliveries d JOIN counts c ON d.file = c.file AND d.previous_at = c.ingested_at
), changes AS (SELECT file, ingested_at, line, sum(here) - sum(before) AS more FROM pairs GROUP BY ALL)
SELECT file, ingested_at, previous_at, n_lines,
       CAST(sum(greatest(more, 0)) AS BIGINT) AS n_added, CAST(sum(greatest(-more, 0)) AS BIGINT) AS n_removed
FROM deliveries JOIN changes USING (file, ingested_at) WHERE previous_at IS NOT NULL GROUP BY ALL
"""


def compare_deliveries(lines: DataFrame, changed_dir: str) -> DataFrame:
    """Compare each delivery of a file with the one before it.

    ``lines`` has ``file, ingested_at, line_no, line``; a delivery is all rows of a file with
    one ``ingested_at``, and rows loaded twice count once.  Returns ``file, ingested_at,
    previous_at, n_lines, n_added, n_removed`` for every delivery but a file's first.  Lines
    count as often as they occur, wherever they stand.  The lines themselves go to the
    new table ``changed_dir``: ``file, ingested_at, change, line, n`` with ``change`` added or removed.

    No delivery is joined with another: each line is counted for its own delivery and
    against the next one, and the sums are the changes.
    """
    delivery = ["file", "ingested_at"]
    counts = lines.select(*delivery, "line_no", "line").distinct().groupBy(*delivery, "line").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("file").orderBy("ingested_at")
    times = lines.select(delivery).distinct().select(
        *delivery, F.lag("ingested_at").over(order).alias("previous_at"), F.lead("ingested_at").over(order).alias("next_at")
    )
    counted = counts.join(times, delivery)
    here = counted.select(*delivery, "previous_at", "line", F.col("n").alias("here"), F.col("n").alias("more"))
    after = counted.filter("next_at IS NOT NULL").select(
        "file", F.col("next_at").alias("ingested_at"), F.col("ingested_at").alias("previous_at"), "line", F.lit(0).alias("here"), (-F.col("n")).alias("more")
    )
    changes = here.filter("previous_at IS NOT NULL").unionByName(after).groupBy(*delivery, "previous_at", "line").agg(
        F.sum("here").alias("here"), F.sum("more").alias("more")
    )
    changed = changes.filter("more != 0").select(
        *delivery, F.when(F.col("more") > 0, "added").otherwise("removed").alias("change"), "line", F.abs("more").alias("n")
    )
    changed.write.parquet(changed_dir)
    total = lambda column, name: F.sum(column).alias(name)
    return changes.groupBy(*delivery, "previous_at").agg(
        total("here", "n_lines"), total(F.greatest("more", F.lit(0)), "n_added"), total(F.greatest(-F.col("more"), F.lit(0)), "n_removed")
    )


def delivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The changes in ``late_lines``; the changed lines go to a new table under the session's shared folder."""
    return compare_deliveries(read_table(spark, tables_dir, "late_lines"), fresh_path(spark, "changed-lines"))
