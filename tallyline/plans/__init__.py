"""End-to-end jobs over a folder of tables or a folder of text files.

A folder of tables holds one Parquet dataset per table, named
``<table>.parquet``: ``late_lines`` and ``late_uploads`` (lines of lateness
files as they landed), ``late_records`` (typed lateness records) and
``text_lines`` (lines of plain text files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` from the folder of tables ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
