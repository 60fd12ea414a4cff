"""Tab-separated lateness lines: fields, the measure grammar and the guards.

A lateness line is ``id<TAB>minutes`` optionally followed by more
tab-separated fields that no job reads.  Field 1 is the student id, kept
verbatim.  Field 2 is the measure; it is read as a number after removing
surrounding ASCII spaces.  A line is malformed when it has no tab, when field 2
is empty or only spaces, or when field 2 is not a number.  Every job that reads
lateness lines fails on a malformed line instead of skipping or repairing it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"

# A number: optional sign, digits with at most one decimal point and at least
# one digit, optional exponent (e or E, optional sign, digits); or NaN or
# Infinity, optionally signed.
NUMBER = r"[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)"

# Field 2 alone, spaces already removed (\z is the very end; $ would also
# accept a trailing line break).
MEASURE_PATTERN = rf"^{NUMBER}\z"

# A whole well-formed line: field 1, a tab, field 2 as spaces around a number,
# then a tab or the end.  Anchored, so the match never scans later fields.
WELL_FORMED_LINE_PATTERN = rf"^[^\t]*+\t *+{NUMBER} *+(?:\t|\z)"

NO_TAB = "no_tab"
EMPTY_MEASURE = "empty_measure"
BAD_MEASURE = "bad_measure"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_field(line: Column | str) -> Column:
    """Field 1 of a line, verbatim (the whole line when it has no tab)."""
    return F.substring_index(_col(line), TAB, 1)


def measure_text(line: Column | str) -> Column:
    """Field 2 of a line with surrounding ASCII spaces removed."""
    second = F.substring_index(F.substring_index(_col(line), TAB, 2), TAB, -1)
    return F.btrim(second, F.lit(" "))


def line_problem(line: Column | str) -> Column:
    """Why a line is malformed ('no_tab', 'empty_measure', 'bad_measure'), NULL if fine."""
    line = _col(line)
    text = measure_text(line)
    return (
        F.when(F.instr(line, TAB) == 0, F.lit(NO_TAB))
        .when(text == "", F.lit(EMPTY_MEASURE))
        .when(~text.rlike(MEASURE_PATTERN), F.lit(BAD_MEASURE))
    )


def well_formed_guard(line: Column | str) -> Column:
    """TRUE for a well-formed line; raises an error naming the line otherwise.

    Used as a filter condition so that the check runs even when a caller
    only counts rows (a projected column that nobody reads is pruned).
    """
    line = _col(line)
    fine = line.isNull() | line.rlike(WELL_FORMED_LINE_PATTERN)
    return F.when(fine, F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("malformed lateness line ("), line_problem(line), F.lit("): "), line))
    )


def measure_value(line: Column | str, dtype: str = "double") -> Column:
    """Field 2 as a number of ``dtype`` ('double' or 'float').

    Only meaningful on lines that passed ``well_formed_guard``; the cast of
    a string straight to float rounds the decimal once, to the nearest float32.
    """
    return measure_text(line).cast(dtype)


def checked_measure(line: Column | str) -> Column:
    """Field 2 as a double; reading it fails on a malformed line.

    Unlike the guard, which is a filter that Spark may run before a join, this
    checks only the lines whose measures are used.
    """
    return F.when(well_formed_guard(line), measure_value(line))


def finite_guard(value: Column | str, what: str) -> Column:
    """``value`` unchanged when finite or NULL; raises on NaN or an infinity."""
    value = _col(value)
    bad = F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
    return F.when(bad, F.raise_error(F.concat(F.lit(f"non-finite {what}: "), value.cast("string")))).otherwise(
        value
    )
