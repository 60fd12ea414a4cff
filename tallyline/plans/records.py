"""Jobs over typed lateness records (``late_records``).

The key is ``student_id`` compared verbatim; records with a NULL id are
dropped.  The measure is ``late`` (minutes late) or ``score`` (an integer
35 to 100).  Records sent twice repeat exactly and count each time, as the
lateness files count repeated lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.aggregates import (
    avg_by_key,
    count_distinct_keys,
    mean_of_means,
    sum_by_key,
    truncated_total,
)
from tallyline.operators.ordering import sort_by_text_key
from tallyline.operators.report import append_total_row, order_report
from tallyline.plans import read_table
from tallyline.shared import fresh_path
from tallyline.sources.text import read_key_value_text, write_key_value_text

# Equivalent SQL (DuckDB dialect) over the table late_records for the jobs
# below; the tests compare each job with it.
SCORE_TOTAL_PER_STUDENT_SQL = """
SELECT student_id AS key, CAST(sum(score) AS BIGINT) AS total
FROM late_records WHERE student_id IS NOT NULL GROUP BY student_id
"""

MEAN_LATE_PER_STUDENT_SQL = """
SELECT student_id AS key, avg(late) AS mean
FROM late_records WHERE student_id IS NOT NULL GROUP BY student_id
"""

DISTINCT_STUDENTS_SQL = """
SELECT CAST(count(DISTINCT student_id) AS BIGINT) AS n_keys FROM late_records
"""

MEAN_OF_STUDENT_MEANS_SQL = """
SELECT coalesce(avg(m), 'NaN'::DOUBLE) AS mean
FROM (SELECT avg(late) AS m FROM late_records WHERE student_id IS NOT NULL GROUP BY student_id)
"""

FLOORED_LATE_TOTAL_SQL = """
SELECT CAST(coalesce(sum(floor(late)), 0) AS BIGINT) AS total FROM late_records
"""

STUDENTS_IN_BYTE_ORDER_SQL = """
SELECT key, CAST(row_number() OVER (ORDER BY key) AS BIGINT) AS pos
FROM (SELECT DISTINCT student_id AS key FROM late_records WHERE student_id IS NOT NULL)
"""

STUDENT_MEANS_WITH_TOTAL_SQL = """
WITH m AS (
  SELECT student_id AS key, avg(late) AS mean
  FROM late_records WHERE student_id IS NOT NULL GROUP BY student_id
)
SELECT key, mean, false AS is_total FROM m
UNION ALL
SELECT 'total', coalesce(avg(mean), 'NaN'::DOUBLE), true FROM m
"""

RECORDS_PER_STUDENT_SQL = """
SELECT student_id AS key, CAST(count(*) AS BIGINT) AS n
FROM late_records WHERE student_id IS NOT NULL GROUP BY student_id
"""


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "late_records")


def score_total_per_student(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``key, total``: sum of ``score`` per student id, NULL scores skipped."""
    return sum_by_key(_records(spark, tables_dir), key="student_id", value="score")


def mean_late_per_student(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``key, mean``: mean minutes late per student id, every record counted."""
    return avg_by_key(_records(spark, tables_dir), key="student_id", value="late")


def distinct_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n_keys``: number of distinct student ids, the report footer's denominator."""
    return count_distinct_keys(_records(spark, tables_dir), key="student_id")


def mean_of_student_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``mean``: the unweighted mean over student ids of each id's mean minutes late."""
    return mean_of_means(mean_late_per_student(spark, tables_dir))


def floored_late_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``total``: sum of floor(late) over all records; fails on NaN or infinity."""
    return truncated_total(_records(spark, tables_dir), value="late")


def students_in_byte_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``key, pos``: each distinct student id with its rank in byte order."""
    return sort_by_text_key(_records(spark, tables_dir), key="student_id")


def student_means_with_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``key, mean, is_total``: per-student means in key order, then the mean-of-means total row."""
    return order_report(append_total_row(mean_late_per_student(spark, tables_dir)))


def records_per_student_text(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """``key, n``: record counts per student written as ``key<TAB>n`` text, read back.

    The lines go into ``output_dir``, which must not exist (a new folder under
    the shared folder when not given).  A NULL field or a key holding a tab,
    CR or LF fails the job before anything is written.
    """
    output_dir = output_dir or fresh_path(spark, "records-per-student")
    records = _records(spark, tables_dir).filter(F.col("student_id").isNotNull())
    counts = records.groupBy(F.col("student_id").alias("key")).agg(F.count(F.lit(1)).alias("n"))
    write_key_value_text(counts, "key", "n", output_dir)
    return read_key_value_text(spark, output_dir).withColumnRenamed("value", "n")
