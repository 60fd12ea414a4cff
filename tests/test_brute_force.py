"""Single-precision jobs over the sf0.01 tables against line-by-line Python versions."""

import math
import struct
from collections import defaultdict

import duckdb
from tallyline.plans import lateness


def f32(x):
    return struct.unpack("f", struct.pack("f", x))[0]


def to_int32(x):
    if math.isnan(x):
        return 0
    return int(max(min(x, 2**31 - 1), -(2**31)))


def ordered_measures(tables_dir, order):
    """(group, measure text) rows of late_lines in the given SQL order."""
    sql = f"""
        SELECT file, split_part(line, chr(9), 1) AS key, trim(split_part(line, chr(9), 2), ' ') AS m
        FROM read_parquet('{tables_dir}/late_lines.parquet') ORDER BY {order}
    """
    return duckdb.sql(sql).fetchall()


def test_float32_total_per_file_line_by_line(spark, tables_dir):
    totals = defaultdict(int)
    for file, _, text in ordered_measures(tables_dir, "file, ingested_at, line_no"):
        # Python's float() rounds the decimal to double first; with two decimals
        # the double-then-float32 result equals a direct float32 parse.
        totals[file] = to_int32(f32(f32(float(totals[file])) + f32(float(text))))
    got = {r.file: r.total for r in lateness.float32_total_per_file(spark, tables_dir).collect()}
    assert got == dict(totals)
