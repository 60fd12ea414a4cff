"""Per-key and whole-table aggregates on small rows with NULLs, repeats and look-alike keys."""

import math

import pytest

from tallyline.operators.aggregates import (
    avg_by_key,
    count_distinct_keys,
    mean_of_means,
    sum_by_key,
    truncated_total,
)
from tallyline.operators.ordering import sort_by_text_key

# Made-up student ids and measures.
ROWS = [
    ("000000012", 2.5, 70),
    ("000000012", 2.5, 70),  # a record sent twice counts twice
    ("12", -0.5, None),
    ("000000012 ", 0.0, 80),
    ("０１２", None, None),
    (None, 9.0, 100),
    ("000000000", 1.25, 35),
    ("000000000", 0.75, None),
]


@pytest.fixture()
def records(spark):
    return spark.createDataFrame(ROWS, "student_id string, late double, score int")


def test_sum_by_key(records):
    got = {r.key: r.total for r in sum_by_key(records, "student_id", "score").collect()}
    assert got == {"000000012": 140, "12": None, "000000012 ": 80, "０１２": None, "000000000": 35}


def test_avg_by_key(records):
    got = {r.key: r.mean for r in avg_by_key(records, "student_id", "late").collect()}
    assert got == {"000000012": 2.5, "12": -0.5, "000000012 ": 0.0, "０１２": None, "000000000": 1.0}


def test_count_distinct_keys(records):
    assert count_distinct_keys(records, "student_id").first().n_keys == 5


def test_mean_of_means_weights_each_key_once(records):
    means = avg_by_key(records, "student_id", "late")
    assert mean_of_means(means).first().mean == pytest.approx((2.5 - 0.5 + 0.0 + 1.0) / 4)
    doubled = records.unionByName(records.filter("student_id = '12'"))
    assert mean_of_means(avg_by_key(doubled, "student_id", "late")).first().mean == pytest.approx(0.75)


def test_truncated_total(spark, records):
    assert truncated_total(records, "late").first().total == 2 + 2 - 1 + 0 + 1 + 9 + 0
    fives = spark.createDataFrame([(0.9,), (0.9,), (0.9,)], "late double")
    assert truncated_total(fives, "late").first().total == 0
    for bad in (float("nan"), float("inf"), float("-inf")):
        df = spark.createDataFrame([(1.0,), (bad,)], "late double")
        with pytest.raises(Exception, match="non-finite"):
            truncated_total(df, "late").collect()


def test_sort_by_text_key_drops_nulls_and_repeats(records):
    rows = sorted(sort_by_text_key(records, "student_id").collect(), key=lambda r: r.pos)
    assert [r.key for r in rows] == ["000000000", "000000012", "000000012 ", "12", "０１２"]
    assert [r.pos for r in rows] == [1, 2, 3, 4, 5]
