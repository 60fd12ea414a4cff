"""What the lateness files said when a record was typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.operators.parse import lines_with_school_day, parse_tsv_measures
from tallyline.plans import read_table
from tallyline.plans.coverage import FULL_WIDTH_DIGITS, student_number

RECORD = ["record_id", "student_id", "school_day", "recorded_at", "late"]
STUDENT_DAY = ["number", "school_day"]

# Equivalent SQL (DuckDB dialect); the tests compare the job with it.
LATENESS_AS_KNOWN_SQL = f"""
WITH lines AS (
  SELECT file, line_no, ingested_at, strptime(regexp_extract(file, '([0-9]{{8}})[^/]*$', 1), '%Y%m%d')::DATE AS school_day,
         ltrim(trim(translate(split_part(line, chr(9), 1), '{FULL_WIDTH_DIGITS}', '0123456789')), '0') AS number,
         CAST(trim(split_part(line, chr(9), 2), ' ') AS DOUBLE) AS late
  FROM late_lines
), records AS (
  SELECT DISTINCT record_id, student_id, school_day, recorded_at, late,
         ltrim(trim(translate(student_id, '{FULL_WIDTH_DIGITS}', '0123456789')), '0') AS number
  FROM late_records
)
SELECT r.record_id, r.student_id, r.school_day, r.recorded_at, r.late,
       l.late AS known_late, l.ingested_at AS known_at, l.file, l.line_no
FROM records r LEFT JOIN lines l
  ON r.number = l.number AND r.number != '' AND r.school_day = l.school_day AND l.ingested_at <= r.recorded_at
QUALIFY row_number() OVER (PARTITION BY r.record_id ORDER BY l.ingested_at DESC, l.file DESC, l.line_no DESC) = 1
"""


def lateness_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``record_id, student_id, school_day, recorded_at, late, known_late, known_at, file, line_no`` per record.

    The last four describe the student's newest line for that day among those that had landed when
    the record was entered; of lines that landed together it is the last by file and line number.
    They are NULL if there was none.  Ids are compared without what their spellings differ in; a missing id
    or one of zeros alone (an unreadable badge) names nobody and has no line.  Repeated
    records count once.  A malformed line in any file fails the job.

    Lines and records of a student and day are put in order of time and passed once, so
    no record is paired with every line.
    """
    lines = lines_with_school_day(read_table(spark, tables_dir, "late_lines"))
    lines = parse_tsv_measures(lines, keep=["school_day", "ingested_at", "file", "line_no"]).select(
        student_number("key").alias("number"), "school_day", F.col("ingested_at").alias("at"),
        F.struct("ingested_at", "file", "line_no", "value").alias("line"),
    )
    records = read_table(spark, tables_dir, "late_records").select(RECORD).distinct()
    records = records.select(
        student_number("student_id").alias("number"), "school_day", F.col("recorded_at").alias("at"), F.struct(*RECORD).alias("record")
    )
    named = F.coalesce(F.col("number") != "", F.lit(False))
    moments = lines.filter(named).unionByName(records.filter(named), allowMissingColumns=True)
    # Moments that are equal count as known to each other.
    known = moments.withColumn("line", F.max("line").over(Window.partitionBy(*STUDENT_DAY).orderBy("at"))).filter("record IS NOT NULL")
    rows = known.unionByName(records.filter(~named), allowMissingColumns=True)
    return rows.select(
        "record.*", F.col("line.value").alias("known_late"), F.col("line.ingested_at").alias("known_at"), "line.file", "line.line_no"
    )
