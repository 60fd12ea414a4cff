"""The lateness report kept current while lateness files keep landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.operators.parse import parse_tsv_measures
from tallyline.operators.report import append_total_row
from tallyline.shared import fresh_path
from tallyline.sources.tables import stream_table
from tallyline.streaming.changes import current_values, start_update_query

CHANGES_SCHEMA = "key string, sum double, n bigint"
KEYS = ("key",)
VALUES = ("sum", "n")


def start_lateness_report(
    lines: DataFrame,
    changes_dir: str,
    checkpoint_dir: str,
    line: str = "line",
    trigger: dict | None = None,
    snapshot_every: int = 50,
) -> StreamingQuery:
    """Start the incremental lateness report over the streaming DataFrame ``lines``.

    Each batch's lines are parsed (a malformed line fails the query), and
    each key's running sum and line count are updated in the state store;
    changed keys are published to ``changes_dir``.  Lines count whenever they
    arrive: there is no watermark and nothing is dropped for landing late.
    Every ``snapshot_every`` batches all keys are written as a snapshot, so
    reading the report stays proportional to the keys, not the history.
    """
    measures = parse_tsv_measures(lines, line=line)
    running = measures.groupBy("key").agg(F.sum("value").alias("sum"), F.count(F.lit(1)).alias("n"))
    return start_update_query(
        running, changes_dir, checkpoint_dir, CHANGES_SCHEMA, KEYS, VALUES, trigger=trigger, snapshot_every=snapshot_every
    )


def current_lateness_report(spark: SparkSession, changes_dir: str) -> DataFrame:
    """``key, mean, is_total``: the report as of the last published batch."""
    latest = current_values(spark, changes_dir, CHANGES_SCHEMA, KEYS, VALUES)
    means = latest.select("key", (F.col("sum") / F.col("n")).alias("mean"))
    return append_total_row(means)


def stream_lateness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report after streaming everything that ``late_lines`` holds so far."""
    changes = fresh_path(spark, "report-changes")
    checkpoint = fresh_path(spark, "report-checkpoint")
    lines = stream_table(spark, tables_dir, "late_lines", checkpoint)
    start_lateness_report(lines, changes, checkpoint).awaitTermination()
    return current_lateness_report(spark, changes)
