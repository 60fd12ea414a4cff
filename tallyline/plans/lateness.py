"""Jobs over lateness lines: the report, its text, per-file and per-day reports, totals.

Lateness lines are ``id<TAB>minutes[<TAB>...]``.  Jobs either read a folder
of lateness text files, or the tables ``late_lines`` (exported daily files
as they landed: ``file``, ``line_no``, ``line``, ``ingested_at``) and
``late_uploads`` (files uploaded by hand, same columns).  Every job fails on
a malformed line; the text-writing jobs check the whole result before they
create their output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.fields import (
    WELL_FORMED_LINE_PATTERN,
    checked_measure,
    key_field,
    line_problem,
    measure_value,
    well_formed_guard,
)
from tallyline.functions.float_text import float32_text_col
from tallyline.operators.aggregates import avg_by_key, truncated_total
from tallyline.operators.float32_folds import float32_sums, float32_running_totals
from tallyline.operators.parse import lines_with_class, lines_with_school_day, parse_tsv_measures
from tallyline.operators.report import REPORT_ORDER, TOTAL_KEY, append_total_row, lateness_report
from tallyline.plans import read_table
from tallyline.shared import materialize
from tallyline.sources.text import (
    key_value_lines,
    read_lines_with_position,
    refuse_existing,
    scan_text_lines,
    union_daily_files,
    write_ordered_lines,
)

# Equivalent SQL (DuckDB dialect) over the tables late_lines and late_uploads;
# the tests compare the jobs with it (field 1 verbatim, field 2 as a number
# without spaces).
LATENESS_REPORT_SQL = """
WITH v AS (
  SELECT split_part(line, chr(9), 1) AS key,
         CAST(trim(split_part(line, chr(9), 2), ' ') AS DOUBLE) AS value
  FROM late_lines
), m AS (SELECT key, avg(value) AS mean FROM v GROUP BY key)
SELECT key, mean, false AS is_total FROM m
UNION ALL
SELECT 'total', coalesce(avg(mean), 'NaN'::DOUBLE), true FROM m
"""

REPORT_BY_FILE_SQL = """
WITH v AS (
  SELECT file, split_part(line, chr(9), 1) AS key,
         CAST(trim(split_part(line, chr(9), 2), ' ') AS DOUBLE) AS value
  FROM late_lines
), m AS (SELECT file, key, avg(value) AS mean FROM v GROUP BY file, key)
SELECT file, key, mean, false AS is_total FROM m
UNION ALL
SELECT file, 'total', avg(mean), true FROM m GROUP BY file
"""

REPORT_BY_DAY_SQL = """
WITH v AS (
  SELECT strptime(regexp_extract(file, '([0-9]{8})[^/]*$', 1), '%Y%m%d')::DATE AS school_day,
         split_part(line, chr(9), 1) AS key,
         CAST(trim(split_part(line, chr(9), 2), ' ') AS DOUBLE) AS value
  FROM late_lines
), m AS (SELECT school_day, key, avg(value) AS mean FROM v GROUP BY school_day, key)
SELECT school_day, key, mean, false AS is_total FROM m
UNION ALL
SELECT school_day, 'total', avg(mean), true FROM m GROUP BY school_day
"""

REPORT_BY_CLASS_SQL = """
WITH v AS (
  SELECT split_part(file, '/', 1) AS class, split_part(line, chr(9), 1) AS key,
         CAST(trim(split_part(line, chr(9), 2), ' ') AS DOUBLE) AS value
  FROM late_lines
), m AS (SELECT class, key, avg(value) AS mean FROM v GROUP BY class, key)
SELECT class, key, mean, false AS is_total FROM m
UNION ALL
SELECT class, 'total', avg(mean), true FROM m GROUP BY class
"""

LATEST_DELIVERY_REPORT_SQL = """
WITH latest AS (SELECT file, max(ingested_at) AS ingested_at FROM late_lines GROUP BY file),
kept AS (
  SELECT DISTINCT l.file, l.ingested_at, l.line_no, l.line
  FROM late_lines l JOIN latest USING (file, ingested_at)
), v AS (
  SELECT split_part(line, chr(9), 1) AS key,
         CAST(trim(split_part(line, chr(9), 2), ' ') AS DOUBLE) AS value
  FROM kept
), m AS (SELECT key, avg(value) AS mean FROM v GROUP BY key)
SELECT key, mean, false AS is_total FROM m
UNION ALL
SELECT 'total', coalesce(avg(mean), 'NaN'::DOUBLE), true FROM m
"""

RECORDS_VS_FILES_SQL = """
WITH f AS (
  SELECT split_part(line, chr(9), 1) AS key,
         make_date(CAST(substr(split_part(file, '/', -1), 1, 4) AS INT), CAST(substr(split_part(file, '/', -1), 5, 2) AS INT),
                   CAST(substr(split_part(file, '/', -1), 7, 2) AS INT)) AS school_day,
         avg(CAST(trim(split_part(line, chr(9), 2), ' ') AS DOUBLE)) AS file_mean
  FROM late_lines GROUP BY 1, 2
), r AS (
  SELECT student_id AS key, school_day, avg(late) AS record_mean, count(*) AS n
  FROM late_records WHERE student_id IS NOT NULL GROUP BY 1, 2
), j AS (
  SELECT coalesce(f.key, r.key) AS key, coalesce(f.school_day, r.school_day) AS school_day,
         f.file_mean, r.record_mean, f.key IS NOT NULL AS in_files, r.key IS NOT NULL AS in_records
  FROM f FULL OUTER JOIN r ON f.key = r.key AND f.school_day = r.school_day
)
SELECT key, school_day, file_mean, record_mean,
       CASE WHEN NOT in_records THEN 'only_in_files'
            WHEN NOT in_files THEN 'only_in_records'
            ELSE 'differs' END AS status
FROM j
WHERE NOT in_records OR NOT in_files
   OR NOT coalesce(file_mean IS NOT DISTINCT FROM record_mean OR abs(file_mean - record_mean) <= 1e-9, false)
"""

FLOORED_TOTAL_PER_FILE_SQL = """
SELECT file, CAST(sum(floor(CAST(trim(split_part(line, chr(9), 2), ' ') AS DOUBLE))) AS BIGINT) AS total
FROM late_lines GROUP BY file
"""

PARSED_LINES_SQL = """
SELECT split_part(line, chr(9), 1) AS key,
       CAST(trim(split_part(line, chr(9), 2), ' ') AS DOUBLE) AS value
FROM late_lines
"""

MALFORMED_LINES_SQL = """
WITH all_lines AS (
  SELECT 'late_lines' AS source, file, line_no, ingested_at, line FROM late_lines
  UNION ALL
  SELECT 'late_uploads', file, line_no, ingested_at, line FROM late_uploads
), checked AS (
  SELECT *, trim(split_part(line, chr(9), 2), ' ') AS m FROM all_lines
)
SELECT DISTINCT source, file, line_no, ingested_at, line,
  CASE WHEN strpos(line, chr(9)) = 0 THEN 'no_tab'
       WHEN m = '' THEN 'empty_measure'
       ELSE 'bad_measure' END AS reason
FROM checked
WHERE strpos(line, chr(9)) = 0 OR m = ''
   OR NOT regexp_full_match(m, '[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)')
"""


def _report_table(report: DataFrame) -> DataFrame:
    """The report with its written line, materialized: every line was parsed, none is written yet."""
    keep = ("key", "mean", "is_total")
    return materialize(key_value_lines(report, "key", float32_text_col("mean"), order=keep), "report")


def write_report(report: DataFrame, output_dir: str) -> DataFrame:
    """Check ``report`` completely, then write its ``key<TAB>mean`` lines into the new ``output_dir``.

    Means are written in float32 notation; lines are ordered by key bytes
    with the total line last, across part files.  Returns the report as
    written (``key, mean, is_total, line``).
    """
    table = _report_table(report)
    write_ordered_lines(table, output_dir, REPORT_ORDER)
    return table


def lateness_report_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """``key, mean, is_total``: the lateness report over every file under ``input_dir``.

    Reads all files under the folder as one input (duplicate lines kept),
    writes the report as text into the new folder ``output_dir`` and returns
    it.  A malformed line anywhere fails the job and no output folder is made.
    """
    refuse_existing(spark, output_dir)
    report = lateness_report(scan_text_lines(spark, input_dir))
    return write_report(report, output_dir).select("key", "mean", "is_total")


def lateness_report_text_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """``pos, line``: the text the lateness report writes, read back from ``output_dir``."""
    refuse_existing(spark, output_dir)
    report = lateness_report(scan_text_lines(spark, input_dir))
    write_report(report, output_dir)
    return read_lines_with_position(spark, output_dir)


def daily_files_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``line``: all lines of the daily files ``<folder>/<class>/<day>.tsv``, duplicates kept."""
    return union_daily_files(spark, f"{folder.rstrip('/')}/*/*.tsv")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "late_lines")


def parsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``key, value``: every row of ``late_lines`` as a typed row; fails on a malformed line."""
    return parse_tsv_measures(_lines(spark, tables_dir))


def lateness_report_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``key, mean, is_total``: the lateness report over every row of ``late_lines``."""
    return lateness_report(_lines(spark, tables_dir))


def report_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file, key, mean, is_total``: the report computed for each file alone."""
    return lateness_report(_lines(spark, tables_dir), by=["file"])


def report_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``school_day, key, mean, is_total``: the report for each school day over all classes."""
    lines = lines_with_school_day(_lines(spark, tables_dir).select("file", "line"))
    return lateness_report(lines, by=["school_day"])


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """The rows of each file's latest delivery, each copy of a doubly loaded row once.

    A file delivered again later replaces its earlier deliveries; rows equal
    in file, ``ingested_at`` and ``line_no`` are copies of one line.  The latest
    delivery per file is a map-side-combined aggregate, joined back as a
    semi-join (one row per file on the right).
    """
    latest = lines.groupBy("file").agg(F.max("ingested_at").alias("ingested_at"))
    kept = lines.join(latest, ["file", "ingested_at"], "left_semi")
    # Copies are equal in every column, so a distinct over the whole row keeps
    # one of each and stays a hash aggregate.  Rows are dealt out first: next to nothing
    # is a copy, so a task that reads many rows would hold all of them.
    rows = kept.select("file", "ingested_at", "line_no", "line")
    return rows.repartition("file", "ingested_at", "line_no").distinct()


def report_latest_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``key, mean, is_total``: the report with each file counted once, from its latest delivery.

    Malformed lines of replaced deliveries do no harm; one in a latest delivery
    fails the job.  Only the two fields that the report needs are shuffled.
    """
    fields = F.substring_index("line", "\t", 2).alias("line")
    kept = latest_deliveries(_lines(spark, tables_dir).select("file", "ingested_at", "line_no", fields))
    measures = kept.select(key_field("line").alias("key"), checked_measure("line").alias("value"))
    return append_total_row(avg_by_key(measures))


def records_vs_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``key, school_day, file_mean, record_mean, status``: where typed records and files disagree.

    Per student id and school day, the mean minutes late of that day's file
    lines is set against the mean of the typed records (NULL minutes
    skipped).  Only disagreeing pairs are returned: ``only_in_files``,
    ``only_in_records``, or ``differs`` when the means differ by more than
    1e-9 or only one of them is NULL (records whose minutes are all NULL).  Both sides are aggregated, combining map-side, before they are
    joined, so the join sees one row per student and day on each side.
    """
    lines = lines_with_school_day(_lines(spark, tables_dir).select("file", "line"))
    files = avg_by_key(parse_tsv_measures(lines, keep=["school_day"]), by=["school_day"])
    files = files.select("key", "school_day", F.col("mean").alias("file_mean"), F.lit(True).alias("in_files"))
    records = avg_by_key(read_table(spark, tables_dir, "late_records"), key="student_id", value="late", by=["school_day"])
    records = records.select("key", "school_day", F.col("mean").alias("record_mean"), F.lit(True).alias("in_records"))
    joined = files.join(records, ["key", "school_day"], "full_outer")
    in_files, in_records = F.col("in_files").isNotNull(), F.col("in_records").isNotNull()
    same = F.col("file_mean").eqNullSafe(F.col("record_mean")) | (
        F.abs(F.col("file_mean") - F.col("record_mean")) <= F.lit(1e-9)
    )
    status = F.when(~in_records, "only_in_files").when(~in_files, "only_in_records").otherwise("differs")
    return joined.filter(~in_files | ~in_records | ~F.coalesce(same, F.lit(False))).select(
        "key", "school_day", "file_mean", "record_mean", status.alias("status")
    )


def report_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``class, key, mean, is_total``: the report over all daily files of each class.

    The total row of a class is its whole-class average: the mean of its
    students' means, each student weighted once.
    """
    lines = lines_with_class(_lines(spark, tables_dir).select("file", "line"))
    return lateness_report(lines, by=["class"])


def floored_total_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file, total``: per file, the sum of floor(measure) over its lines.

    Order-independent, so it parallelizes and combines map-side; fails on a
    malformed line or a NaN or infinite measure.
    """
    measures = parse_tsv_measures(_lines(spark, tables_dir), keep=["file"])
    return truncated_total(measures, value="value", by=["file"])


def float32_total_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file, total INT``: per file, the single-precision running total of its lines.

    Lines in ``ingested_at, line_no`` order; each measure rounded to float32,
    added to the running integer total in float32 and truncated toward zero.
    """
    lines = _lines(spark, tables_dir).filter(well_formed_guard("line"))
    measures = lines.select("file", "ingested_at", "line_no", measure_value("line", "float").alias("m"))
    return float32_running_totals(measures, "file", "m", ["ingested_at", "line_no"])


def file_total_job(spark: SparkSession, path: str, single_precision: bool = True) -> DataFrame:
    """``file, total``: the total minutes of one lateness text file.

    With ``single_precision`` (the default) the lines are folded in file
    order with a float32 running total truncated after every line (``total``
    INT); otherwise the order-independent sum of floor(measure) (``total``
    BIGINT).  A missing file, a malformed line, or (for the floored sum) a
    non-finite measure fails the job.
    """
    lines = read_lines_with_position(spark, path).withColumn("file", F.lit(path))
    if not single_precision:
        measures = parse_tsv_measures(lines, keep=["file"])
        return truncated_total(measures, value="value", by=["file"])
    checked = lines.filter(well_formed_guard("line"))
    measures = checked.select("file", "pos", measure_value("line", "float").alias("m"))
    return float32_running_totals(measures, "file", "m", ["pos"])


def float32_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``key, mean FLOAT, is_total, text``: the report with single-precision arithmetic.

    Per key and class, measures (rounded to float32) are summed in float32 in
    file, ``ingested_at``, ``line_no`` order; the class sums are added in float32
    and divided by the line count.  For a student of one class this reproduces a
    single-precision report digit for digit, and an id found in every class is
    summed by many tasks.  The total row is the float32 rounding of the exact
    mean of the key means, not a single-precision running sum over all keys.
    ``text`` is the mean as the report prints it.
    """
    lines = _lines(spark, tables_dir).filter(well_formed_guard("line"))
    in_class = F.concat(key_field("line"), F.lit("\t"), F.substring_index("file", "/", 1))
    measures = lines.select(
        in_class.alias("in_class"), "file", "ingested_at", "line_no", measure_value("line", "float").alias("m")
    )
    class_sums = float32_sums(measures, "in_class", "m", ["file", "ingested_at", "line_no"])
    parts = F.sort_array(F.collect_list(F.struct("in_class", "sum")))
    sums = class_sums.groupBy(key_field("in_class").alias("key")).agg(
        F.aggregate(parts, F.lit(0).cast("float"), lambda total, part: total + part["sum"]).alias("sum"), F.sum("n").alias("n")
    )
    # One row per key, written once: the key rows and the total row both read it,
    # so the Python fold runs a single time.
    means = materialize(
        sums.select("key", (F.col("sum") / F.col("n").cast("float")).cast("float").alias("mean")), "float32-means"
    )
    detail = means.select("key", "mean", F.lit(False).alias("is_total"))
    footer = means.agg(F.coalesce(F.avg("mean"), F.lit(float("nan"))).cast("float").alias("mean")).select(
        F.lit(TOTAL_KEY).alias("key"), "mean", F.lit(True).alias("is_total")
    )
    report = detail.unionByName(footer)
    return report.withColumn("text", float32_text_col(F.col("mean").cast("double")))


def malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``source, file, line_no, ingested_at, line, reason``: every line a lateness job would fail on.

    Covers ``late_lines`` and ``late_uploads``; exactly repeated rows appear
    once; well-formed lines give no row.
    """
    columns = ("file", "line_no", "ingested_at", "line")
    sources = [
        read_table(spark, tables_dir, name).select(F.lit(name).alias("source"), *columns)
        for name in ("late_lines", "late_uploads")
    ]
    lines = sources[0].unionByName(sources[1])
    malformed = lines.filter(~F.col("line").rlike(WELL_FORMED_LINE_PATTERN))
    flagged = malformed.withColumn("reason", line_problem("line"))
    return flagged.dropDuplicates(["source", "file", "line_no", "ingested_at", "line", "reason"])
