"""Enrolment periods merged into spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.plans import read_table

STUDENT = ["class_code", "student_id"]
NO_END = "9999-12-31"

# Equivalent SQL (DuckDB dialect), by single days instead of periods; the tests compare the job with it.
# It counts a period without an end as lasting until a month after the latest day in the table.
ENROLMENT_SPANS_SQL = """
WITH periods AS (SELECT DISTINCT class_code, student_id, first_day, last_day FROM enrolments),
horizon AS (SELECT greatest(max(first_day), max(last_day)) + 30 AS day FROM periods),
days AS (
  SELECT DISTINCT class_code, student_id, unnest(generate_series(first_day, coalesce(last_day, horizon.day), INTERVAL 1 DAY))::DATE AS day
  FROM periods, horizon
), numbered AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY class_code, student_id ORDER BY day) AS INT) AS span FROM days
), spans AS (SELECT class_code, student_id, min(day) AS first_day, max(day) AS last_day FROM numbered GROUP BY class_code, student_id, span)
SELECT s.class_code, s.student_id, s.first_day, CASE WHEN s.last_day < horizon.day THEN s.last_day END AS last_day, count(*) AS n_periods
FROM spans s JOIN periods p ON s.class_code = p.class_code AND s.student_id = p.student_id
  AND p.first_day BETWEEN s.first_day AND s.last_day AND coalesce(p.last_day, p.first_day) >= p.first_day, horizon
GROUP BY ALL
"""


def merge_periods(periods: DataFrame) -> DataFrame:
    """``class_code, student_id, first_day, last_day, n_periods``: each student's unbroken spans in a class.

    Periods that overlap, or follow each other without a day between, make one span.
    ``last_day`` is NULL while no end is known.  Repeated periods count once; one that ends
    before it begins holds no day and is left out.
    """
    end = F.coalesce("last_day", F.lit(NO_END).cast("date"))
    periods = periods.select(*STUDENT, "first_day", end.alias("end")).distinct().filter("first_day <= end")
    order = Window.partitionBy(*STUDENT).orderBy("first_day", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    periods = periods.withColumn("starts", F.coalesce(F.date_sub("first_day", 1) > reached, F.lit(True)))
    spans = periods.withColumn("span", F.count_if("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = spans.groupBy(*STUDENT, "span").agg(
        F.min("first_day").alias("first_day"), F.max("end").alias("end"), F.count(F.lit(1)).alias("n_periods")
    )
    return merged.select(*STUDENT, "first_day", F.nullif("end", F.lit(NO_END).cast("date")).alias("last_day"), "n_periods")


def enrolment_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spans of all ``enrolments``."""
    return merge_periods(read_table(spark, tables_dir, "enrolments"))
