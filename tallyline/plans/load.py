"""Load lateness files into one typed table, setting malformed lines aside."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.fields import TAB, WELL_FORMED_LINE_PATTERN, line_problem, measure_value
from tallyline.operators.parse import lines_with_school_day
from tallyline.plans import read_table
from tallyline.plans.lateness import latest_deliveries
from tallyline.shared import fresh_path, materialize

SOURCES = ("late_lines", "late_uploads")
KEY = ["source", "file", "line_no", "ingested_at"]


def _add_new_rows(rows: DataFrame, path: str) -> DataFrame:
    """Append the rows that the table at ``path`` lacks; returns the table."""
    try:
        rows = rows.join(rows.sparkSession.read.parquet(path).select(KEY), KEY, "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.parquet(path)


def load_lateness(spark: SparkSession, tables_dir: str, typed_dir: str, malformed_dir: str) -> DataFrame:
    """Load the latest delivery of every exported and uploaded file.

    Typed rows are added to the table ``typed_dir``, malformed lines with their
    ``reason`` to ``malformed_dir``.  A repeated load adds nothing twice; rows of
    replaced deliveries stay in the tables.  Returns the typed rows of the latest
    deliveries: ``source, file, line_no, ingested_at, class_code, school_day,
    student_id, late, score, note``.
    """
    latest = [latest_deliveries(read_table(spark, tables_dir, name)).withColumn("source", F.lit(name)) for name in SOURCES]
    lines = materialize(latest[0].unionByName(latest[1]), "latest-deliveries")
    fine = F.coalesce(F.col("line").rlike(WELL_FORMED_LINE_PATTERN), F.lit(False))
    _add_new_rows(lines.filter(~fine).select(*KEY, "line", line_problem("line").alias("reason")), malformed_dir)
    fields = F.split("line", TAB)
    typed = lines_with_school_day(lines.filter(fine)).select(
        "source", "file", "line_no", "ingested_at", F.element_at(F.split("file", "/"), -2).alias("class_code"), "school_day",
        fields[0].alias("student_id"), F.when(fine, measure_value("line")).alias("late"),
        F.try_element_at(fields, F.lit(3)).try_cast("int").alias("score"), F.try_element_at(fields, F.lit(4)).alias("note"),
    )
    table = _add_new_rows(typed, typed_dir)
    return table.join(lines.select(KEY), KEY, "left_semi").select(typed.columns)


def lateness_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load into new tables under the session's shared folder."""
    return load_lateness(spark, tables_dir, fresh_path(spark, "lateness"), fresh_path(spark, "malformed-lines"))
