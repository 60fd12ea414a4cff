"""Tokens and word counts."""

import os

from pyspark.sql import functions as F

from tallyline.functions.tokens import DELIMITERS
from tallyline.operators.tokenize import tokenize_words, word_count
from tallyline.plans.words import file_keywords, word_count_job
from tests.conftest import read_parts, write_files

# Delimiters are exactly space, tab, LF, CR and form feed.
DELIMITER_SAMPLE = " b  a\tA\fa,\r\n\na x\x0by p\xa0q"


def test_token_delimiters(spark, workdir):
    folder = write_files(os.path.join(workdir, "in"), {"f.txt": DELIMITER_SAMPLE})
    rows = word_count_job(spark, folder, os.path.join(workdir, "out")).orderBy("word").collect()
    assert [(r.word, r.n) for r in rows] == [
        ("A", 1), ("a", 2), ("a,", 1), ("b", 1), ("p\xa0q", 1), ("x\x0by", 1)
    ]
    text, _ = read_parts(os.path.join(workdir, "out"))
    assert text == "A\t1\na\t2\na,\t1\nb\t1\np\xa0q\t1\nx\x0by\t1\n"


def test_positions_and_law(spark):
    lines = ["  lead and\ttrail  ", "", " \t\f ", "one", "ideo　graphic nbsp\xa0joined", "x" * 3 + " y" * 5000]
    df = spark.createDataFrame([(f"f{i}", i, t) for i, t in enumerate(lines)], "file string, line_no bigint, line string")
    rows = tokenize_words(df, "line", keep=["file", "line_no"]).collect()
    by_line = {}
    for r in rows:
        by_line.setdefault(r.line_no, []).append((r.pos, r.word))
    for i, text in enumerate(lines):
        got = sorted(by_line.get(i, []))
        assert [p for p, _ in got] == list(range(1, len(got) + 1))
        assert "".join(w for _, w in got) == "".join(c for c in text if c not in DELIMITERS)
    assert by_line[0] == [(1, "lead"), (2, "and"), (3, "trail")]
    assert 1 not in by_line and 2 not in by_line


def test_word_count_sums_to_token_count_and_ignores_layout(spark):
    text = ["Word word word, Word", "tin tin  tin", "", "ünï κόσμε 漢字 한국 عربي 🙂 ﬁ"]
    df = spark.createDataFrame([(t,) for t in text * 3], "line string")
    counts = {r.word: r.n for r in word_count(df).collect()}
    assert counts["word"] == 3 and counts["Word"] == 6 and counts["word,"] == 3 and counts["tin"] == 9
    total = tokenize_words(df).count()
    assert sum(counts.values()) == total
    again = {r.word: r.n for r in word_count(df.repartition(5)).collect()}
    assert again == counts


def test_word_count_output_sorted_by_bytes(spark, workdir):
    words = ["b", "B", "a", "ä", "10", "9", "ﬁ", "é", "z"]
    folder = write_files(os.path.join(workdir, "in"), {"x.txt": " ".join(words) + "\n", "y.txt": "a a\n"})
    word_count_job(spark, folder, os.path.join(workdir, "out")).collect()
    text, _ = read_parts(os.path.join(workdir, "out"))
    written = [line.split("\t")[0] for line in text.splitlines()]
    assert written == sorted(set(words), key=lambda w: w.encode("utf-8"))


def test_null_text_gives_no_tokens(spark):
    df = spark.createDataFrame([(None,), ("a",)], "line string")
    assert tokenize_words(df).select(F.collect_list("word")).first()[0] == ["a"]


def test_keywords_of_equal_score_follow_byte_order(spark, workdir):
    # "b" and "a" occur 70,000 times each in the first file; rounding errors must not order them.
    lines = [("f1", 1, "b a c d " * 70_000 + "once")] + [(f"f{i}", 1, "c d") for i in range(2, 40)] + [("f50", 1, "")]
    spark.createDataFrame(lines, "file string, line_no bigint, line string").write.parquet(os.path.join(workdir, "text_lines.parquet"))
    found = [(r.pos, r.word, r.n, r.n_files) for r in file_keywords(spark, workdir).filter("file = 'f1'").orderBy("pos").collect()]
    assert found == [(1, "a", 70_000, 1), (2, "b", 70_000, 1), (3, "c", 70_000, 39), (4, "d", 70_000, 39), (5, "once", 1, 1)]
    assert file_keywords(spark, workdir).filter("file = 'f50'").count() == 0
