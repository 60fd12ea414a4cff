"""Typed rows from lateness lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.fields import key_field, measure_value, well_formed_guard


def parse_tsv_measures(
    lines: DataFrame,
    line: str = "line",
    keep: Sequence[str] = (),
    dtype: str = "double",
) -> DataFrame:
    """Split each lateness line into ``key`` (field 1, verbatim) and ``value`` (field 2).

    One output row per input row, repeats included; columns ``keep`` are
    carried along in front.  ``value`` is field 2 read as ``dtype`` after
    removing surrounding ASCII spaces ('.5' is 0.5, '3.50' is 3.5, '-0.5' is
    -0.5); later fields are ignored.  A line with no tab, or whose field 2 is
    empty or not a number, fails the job, also when the caller only counts
    rows, because the check is a filter rather than a projected column.
    """
    return lines.filter(well_formed_guard(line)).select(
        *keep,
        key_field(line).alias("key"),
        measure_value(line, dtype).alias("value"),
    )


def lines_with_school_day(lines: DataFrame, file: str = "file") -> DataFrame:
    """Add ``school_day``: the date written as yyyymmdd at the start of the file name ``.../<yyyymmdd>...``.

    Built from the fixed-position digits with ``make_date``, which costs about
    half as much per row as parsing with a date pattern.
    """
    name = F.substring_index(F.col(file), "/", -1)

    def digits(start: int, length: int) -> Column:
        return F.substring(name, start, length).cast("int")

    return lines.withColumn("school_day", F.make_date(digits(1, 4), digits(5, 2), digits(7, 2)))


def lines_with_class(lines: DataFrame, file: str = "file") -> DataFrame:
    """Add ``class``: the first folder of the file path ``c<class>/<yyyymmdd>.tsv`` (``c<class>``)."""
    return lines.withColumn("class", F.substring_index(F.col(file), "/", 1))
