"""Class days whose lateness file has not come by the end of the day, watched as files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.plans import read_table
from tallyline.shared import fresh_path
from tallyline.sources.tables import stream_table
from tallyline.streaming.changes import current_values, start_update_query

CHANGES_SCHEMA = "file string, arrived_at timestamp_ntz, last_at timestamp_ntz"
KEYS = ("file",)
VALUES = ("arrived_at", "last_at")

# Equivalent SQL (DuckDB dialect); the tests compare the job with it.
MISSING_FILES_SQL = """
WITH files AS (SELECT file, min(ingested_at) AS arrived_at FROM late_lines GROUP BY file),
days AS (SELECT DISTINCT class_code, school_day, class_code || '/' || strftime(school_day, '%Y%m%d') || '.tsv' AS file FROM class_days)
SELECT class_code, school_day, arrived_at FROM days LEFT JOIN files USING (file)
WHERE school_day + INTERVAL 1 DAY <= (SELECT max(ingested_at) FROM late_lines)
  AND (arrived_at IS NULL OR arrived_at >= school_day + INTERVAL 1 DAY)
"""


def start_file_watch(
    lines: DataFrame, changes_dir: str, checkpoint_dir: str, trigger: dict | None = None, snapshot_every: int = 50
) -> StreamingQuery:
    """Follow when each file of the streaming DataFrame ``lines`` (``file, ingested_at``) first came.

    The state holds one row per file, and after each batch the changed ones are
    published to ``changes_dir``.
    """
    arrivals = lines.groupBy("file").agg(F.min("ingested_at").alias("arrived_at"), F.max("ingested_at").alias("last_at"))
    return start_update_query(
        arrivals, changes_dir, checkpoint_dir, CHANGES_SCHEMA, KEYS, VALUES, trigger=trigger, snapshot_every=snapshot_every
    )


def current_missing_files(spark: SparkSession, changes_dir: str, calendar: DataFrame) -> DataFrame:
    """``class_code, school_day, arrived_at`` of the days in ``calendar`` whose file was not there by midnight.

    The newest line seen so far tells the time, so a day is reported with the first batch
    past its midnight.  ``arrived_at`` is NULL until the file comes; the day stays in the list.
    """
    files = current_values(spark, changes_dir, CHANGES_SCHEMA, KEYS, VALUES)
    now = files.agg(F.max("last_at")).first()[0]
    name = F.concat(F.col("class_code"), F.lit("/"), F.date_format("school_day", "yyyyMMdd"), F.lit(".tsv"))
    midnight = F.date_add("school_day", 1).cast("timestamp_ntz")
    due = calendar.select("class_code", "school_day").distinct().filter(midnight <= F.lit(now).cast("timestamp_ntz"))
    found = due.withColumn("file", name).join(files, "file", "left")
    return found.filter(F.col("arrived_at").isNull() | (F.col("arrived_at") >= midnight)).select("class_code", "school_day", "arrived_at")


def stream_missing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The missing files after streaming everything that ``late_lines`` holds so far, against ``class_days``."""
    changes, checkpoint = fresh_path(spark, "arrivals"), fresh_path(spark, "arrivals-checkpoint")
    start_file_watch(stream_table(spark, tables_dir, "late_lines", checkpoint), changes, checkpoint).awaitTermination()
    return current_missing_files(spark, changes, read_table(spark, tables_dir, "class_days"))
