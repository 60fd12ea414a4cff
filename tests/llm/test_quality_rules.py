import os
import random

import numpy as np
import pandas as pd

from tallyline.llm import quality_rules as rules


def slow_counts(text):
    text = text or ""
    for c in "\t\x0b\x0c\r":
        text = text.replace(c, " ")
    words = text.replace("\n", " ").split(" ")
    words = [w for w in words if w]
    lines = [line for line in text.split("\n") if line.strip(" ")]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated)


def test_counts_match_a_plain_version():
    rng = random.Random(1)
    pieces = ["a", "b", "é#", "\n", "\n\n", " ", "\t", "\x1c", "\xa0", "漢|", "a b a b a b"]
    for _ in range(400):
        text = " ".join(rng.choices(pieces, k=rng.randint(0, 40)))
        assert rules.count_text(text.encode())[:5] == slow_counts(text), repr(text)
    assert rules.count_text(None)[:5] == (0, 0, 0, 0, 0)
    assert rules.count_text(b"w " * 50_000)[:5] == (50_000, 50_000, 0, 0, 50_000)


def test_learning_separates_held_out_rows():
    rng = np.random.default_rng(1)
    x = pd.DataFrame({name: rng.random(3000) for name in rules.FEATURES})
    bad = ((x["symbols_per_word"] > 0.7) & (x["words"] < 0.5)) | (x["upper_share"] > 0.9)
    found = rules.learn_decision_list(x[:2000], bad[:2000].to_numpy())
    rejected = np.logical_or.reduce([rules._covers(rule, x[2000:]) for rule in found])
    assert (rejected == bad[2000:]).mean() > 0.95
    assert rules.learn_decision_list(x, np.zeros(3000, bool)) == []


def test_verdicts_on_labelled_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    verdicts = rules.document_quality(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").toPandas()
    verdicts = verdicts[(verdicts["doc_id"] % 2 == 1) & ~verdicts["base_failed"]]
    assert verdicts.loc[verdicts["quality"] == 1, "kept"].mean() > 0.99
    assert verdicts.loc[verdicts["quality"] == 0, "kept"].mean() < 0.1


def test_odd_rows(spark):
    text = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, text, 1), (1, text, 1), (None, text, 1), (2, None, 1), (3, "", 1)], "doc_id long, text string, _counts int")
    docs = docs.withColumn("a.b", docs["_counts"])
    labels = spark.createDataFrame([(1, None), (None, 1), (7, 0)], "doc_id long, quality int")
    kept = rules.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns and [tuple(r)[1:] for r in kept.collect()] == [(text, 1, 1)] * 3
    assert rules.keep_good_documents(docs.limit(0), labels.limit(0)).count() == 0
