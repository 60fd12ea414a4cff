"""Word counts kept current while text keeps arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions.tokens import tokens
from tallyline.shared import fresh_path
from tallyline.sources.tables import stream_table
from tallyline.streaming.changes import current_values, start_update_query

CHANGES_SCHEMA = "word string, n bigint"
KEYS = ("word",)
VALUES = ("n",)


def start_word_count(
    lines: DataFrame,
    changes_dir: str,
    checkpoint_dir: str,
    text: str = "line",
    trigger: dict | None = None,
    snapshot_every: int = 50,
) -> StreamingQuery:
    """Start incremental word counts over the streaming DataFrame ``lines``."""
    words = lines.select(F.explode(tokens(text)).alias("word"))
    running = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return start_update_query(
        running, changes_dir, checkpoint_dir, CHANGES_SCHEMA, KEYS, VALUES, trigger=trigger, snapshot_every=snapshot_every
    )


def current_word_counts(spark: SparkSession, changes_dir: str) -> DataFrame:
    """``word, n``: counts as of the last published batch."""
    return current_values(spark, changes_dir, CHANGES_SCHEMA, KEYS, VALUES)


def stream_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts after streaming everything that ``text_lines`` holds so far."""
    changes = fresh_path(spark, "word-changes")
    checkpoint = fresh_path(spark, "word-checkpoint")
    lines = stream_table(spark, tables_dir, "text_lines", checkpoint)
    start_word_count(lines, changes, checkpoint).awaitTermination()
    return current_word_counts(spark, changes)
