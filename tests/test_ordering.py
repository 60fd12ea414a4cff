"""Byte order and global positions."""

import os
import random

from tallyline.operators.ordering import sort_by_text_key, with_global_position


def test_sort_by_text_key_byte_order(spark):
    keys = ["1", "10", "2", " 1", "0", "０１", "ａ", "Z", "z", "000000012", "12", "000000012 ", None, "1"]
    df = spark.createDataFrame([(k,) for k in keys], "student_id string")
    rows = sort_by_text_key(df, "student_id").collect()
    want = sorted({k for k in keys if k is not None}, key=lambda k: k.encode("utf-8"))
    assert sorted(rows, key=lambda r: r.pos) == [(k, i + 1) for i, k in enumerate(want)]


def test_global_position_over_many_partitions(spark):
    rng = random.Random(11)
    values = rng.sample(range(10**6), 5000)
    df = spark.createDataFrame([(v, str(v)) for v in values], "v bigint, s string").repartition(13)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = with_global_position(df, ["s"]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = {s: i + 1 for i, s in enumerate(sorted(str(v) for v in values))}
    assert {r.s: r.pos for r in rows} == want
