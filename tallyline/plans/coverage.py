"""Which lateness files arrived, and whom they lack."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.parse import lines_with_class, lines_with_school_day, parse_tsv_measures
from tallyline.plans import read_table

DAY = ["class_code", "school_day"]
FULL_WIDTH_DIGITS = "０１２３４５６７８９"

# Equivalent SQL (DuckDB dialect); the tests compare the job with it.
LATENESS_COVERAGE_SQL = f"""
WITH days AS (SELECT DISTINCT class_code, school_day FROM class_days),
lines AS (
  SELECT split_part(file, '/', 1) AS class_code,
         strptime(regexp_extract(file, '([0-9]{{8}})[^/]*$', 1), '%Y%m%d')::DATE AS school_day,
         ltrim(trim(translate(split_part(line, chr(9), 1), '{FULL_WIDTH_DIGITS}', '0123456789')), '0') AS number,
         CAST(trim(split_part(line, chr(9), 2), ' ') AS DOUBLE) AS late
  FROM late_lines
), named AS (
  SELECT class_code, school_day, number, bool_or(late > 0 AND NOT isnan(late)) AS late FROM lines GROUP BY ALL
), enrolled AS (
  SELECT DISTINCT d.class_code, d.school_day, e.student_id
  FROM days d JOIN enrolments e
    ON d.class_code = e.class_code AND d.school_day >= e.first_day AND d.school_day <= coalesce(e.last_day, d.school_day)
), counted AS (
  SELECT e.class_code, e.school_day, count(*) AS n_enrolled, count(*) FILTER (n.late) AS n_late,
         list(e.student_id ORDER BY e.student_id) FILTER (n.number IS NULL) AS unlisted
  FROM enrolled e LEFT JOIN named n
    ON e.class_code = n.class_code AND e.school_day = n.school_day AND ltrim(e.student_id, '0') = n.number
  GROUP BY ALL
), arrived AS (SELECT DISTINCT class_code, school_day, true AS file_arrived FROM named)
SELECT class_code, school_day, coalesce(file_arrived, false) AS file_arrived, coalesce(n_enrolled, 0) AS n_enrolled,
       CASE WHEN file_arrived THEN coalesce(n_late, 0) END AS n_late,
       CASE WHEN file_arrived THEN coalesce(unlisted, []) END AS unlisted
FROM days LEFT JOIN counted USING (class_code, school_day) LEFT JOIN arrived USING (class_code, school_day)
"""


def student_number(student_id: Column | str) -> Column:
    """A student id without what its spellings differ in: leading zeros, spaces around it, full-width digits."""
    digits = F.translate(student_id, FULL_WIDTH_DIGITS, "0123456789")
    return F.ltrim(F.trim(digits), F.lit("0"))


def named_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``class_code, school_day, number, late``: every student whom a day's file names, and whether as late.

    ``late`` is true if any line has minutes above zero.  A malformed line fails the job.
    """
    lines = lines_with_school_day(lines_with_class(read_table(spark, tables_dir, "late_lines")))
    measures = parse_tsv_measures(lines.withColumnRenamed("class", "class_code"), keep=DAY)
    late = (F.col("value") > 0) & ~F.isnan("value")
    return measures.groupBy(*DAY, student_number("key").alias("number")).agg(F.max(late).alias("late"))


def enrolled_students(days: DataFrame, periods: DataFrame) -> DataFrame:
    """``class_code, school_day, student_id, number``: each student once per day within any of their periods."""
    there = F.col("school_day").between(F.col("first_day"), F.coalesce("last_day", "school_day"))
    enrolled = days.join(periods, "class_code").filter(there).select(*DAY, "student_id").distinct()
    return enrolled.withColumn("number", student_number("student_id"))


def lateness_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``class_code, school_day, file_arrived, n_enrolled, n_late, unlisted`` per day a class met.

    ``unlisted`` are the enrolled students whom no line of the day's file names,
    ``n_late`` counts the enrolled ones with minutes above zero; both are NULL
    if no file arrived.  A malformed line in any file fails the job.
    """
    named = named_students(spark, tables_dir)
    days = read_table(spark, tables_dir, "class_days").select(DAY).distinct()
    enrolled = enrolled_students(days, read_table(spark, tables_dir, "enrolments"))
    counts = enrolled.join(named, [*DAY, "number"], "left").groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("n_enrolled"), F.count_if("late").alias("n_late"),
        F.sort_array(F.collect_list(F.when(F.col("late").isNull(), F.col("student_id")))).alias("unlisted"),
    )
    arrived = named.select(DAY).distinct().withColumn("arrived", F.lit(True))
    rows = days.join(counts, DAY, "left").join(arrived, DAY, "left")
    nobody = F.array().cast("array<string>")
    return rows.select(
        *DAY, F.coalesce("arrived", F.lit(False)).alias("file_arrived"), F.coalesce("n_enrolled", F.lit(0)).alias("n_enrolled"),
        F.when(F.col("arrived"), F.coalesce("n_late", F.lit(0))).alias("n_late"),
        F.when(F.col("arrived"), F.coalesce("unlisted", nobody)).alias("unlisted"),
    )
