"""How often each student on a class list was late, and for how long in a row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.plans import read_table
from tallyline.plans.coverage import DAY, FULL_WIDTH_DIGITS, enrolled_students, named_students

STUDENT = ["class_code", "student_id"]

# Equivalent SQL (DuckDB dialect); the tests compare the job with it.
STUDENT_ATTENDANCE_SQL = f"""
WITH lines AS (
  SELECT split_part(file, '/', 1) AS class_code,
         strptime(regexp_extract(file, '([0-9]{{8}})[^/]*$', 1), '%Y%m%d')::DATE AS school_day,
         ltrim(trim(translate(split_part(line, chr(9), 1), '{FULL_WIDTH_DIGITS}', '0123456789')), '0') AS number,
         CAST(trim(split_part(line, chr(9), 2), ' ') AS DOUBLE) AS late
  FROM late_lines
), named AS (
  SELECT class_code, school_day, number, bool_or(late > 0 AND NOT isnan(late)) AS late FROM lines GROUP BY ALL
), days AS (
  SELECT DISTINCT e.class_code, e.student_id, d.school_day, n.late, n.number IS NULL AS unlisted
  FROM enrolments e
  JOIN class_days d ON d.class_code = e.class_code AND d.school_day >= e.first_day AND d.school_day <= coalesce(e.last_day, d.school_day)
  JOIN (SELECT DISTINCT class_code, school_day FROM lines) f ON f.class_code = d.class_code AND f.school_day = d.school_day
  LEFT JOIN named n ON n.class_code = d.class_code AND n.school_day = d.school_day AND n.number = ltrim(e.student_id, '0')
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY class_code, student_id ORDER BY school_day)
          - row_number() OVER (PARTITION BY class_code, student_id, coalesce(late, false) ORDER BY school_day) AS run FROM days
), runs AS (
  SELECT class_code, student_id, min(school_day) AS start, count(*) AS n FROM numbered WHERE late GROUP BY class_code, student_id, run
)
SELECT s.class_code, s.student_id, coalesce(n_days, 0) AS n_days, coalesce(n_unlisted, 0) AS n_unlisted, coalesce(n_late, 0) AS n_late,
       coalesce(longest_run, 0) AS longest_run, run_start
FROM (SELECT DISTINCT class_code, student_id FROM enrolments) s
LEFT JOIN (
  SELECT class_code, student_id, count(*) AS n_days, count(*) FILTER (unlisted) AS n_unlisted, count(*) FILTER (late) AS n_late FROM days GROUP BY ALL
) USING (class_code, student_id)
LEFT JOIN (
  SELECT class_code, student_id, n AS longest_run, start AS run_start FROM runs
  QUALIFY row_number() OVER (PARTITION BY class_code, student_id ORDER BY n DESC, start) = 1
) USING (class_code, student_id)
"""


def student_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``class_code, student_id, n_days, n_unlisted, n_late, longest_run, run_start`` per student on a class list.

    A student's days are those on which the class met, the student was enrolled and
    the day's file arrived.  ``longest_run`` counts the most of them late in a row, and
    ``run_start`` is the first day of that run, the earliest if tied; without late days it is NULL.
    A malformed line in any file fails the job.
    """
    named = named_students(spark, tables_dir)
    periods = read_table(spark, tables_dir, "enrolments")
    met = read_table(spark, tables_dir, "class_days").select(DAY).distinct()
    days = enrolled_students(met.join(named.select(DAY).distinct(), DAY, "left_semi"), periods).join(named, [*DAY, "number"], "left")
    # Late days with the same number of other days before them follow each other.
    so_far = Window.partitionBy(*STUDENT).orderBy("school_day").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("run", F.count_if(~F.coalesce("late", F.lit(False))).over(so_far))
    runs = days.groupBy(*STUDENT, "run").agg(
        F.count(F.lit(1)).alias("days"), F.count_if(F.col("late").isNull()).alias("unlisted"),
        F.count_if("late").alias("late"), F.min(F.when(F.col("late"), F.col("school_day"))).alias("start"),
    )
    found = runs.groupBy(*STUDENT).agg(
        F.sum("days").alias("n_days"), F.sum("unlisted").alias("n_unlisted"), F.sum("late").alias("n_late"),
        F.min(F.struct((-F.col("late")).alias("late"), "start")).alias("best"),
    )
    none = F.lit(0).cast("bigint")
    return periods.select(STUDENT).distinct().join(found, STUDENT, "left").select(
        *STUDENT, *[F.coalesce(name, none).alias(name) for name in ("n_days", "n_unlisted", "n_late")],
        F.coalesce(-F.col("best.late"), none).alias("longest_run"), F.col("best.start").alias("run_start"),
    )
