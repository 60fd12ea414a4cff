"""Document quality: fixed base checks plus a decision list learned from labels.

Each text is reduced to a few counts (``text_statistics``).  A decision list is
learned from labelled documents by sequential covering: grow a conjunction of
threshold tests that separates bad documents from good ones, prune it on held
out rows, keep it if it is precise enough, remove what it covers, and repeat.
The list is emitted as one ordered Spark conditional expression, so applying it
costs a few comparisons per row and can be read by people.

Words are maximal runs of characters other than the six ASCII white-space
characters.  A NULL or empty text has no words and fails the base checks.
Labelled documents without a label value, or missing from the corpus, are not
used for learning; without usable labels the list is empty and only the base
checks decide.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Labelled documents used for learning; more labels are thinned by a hash of the id.
TRAINING_ROWS = 20_000
# A rule is kept if this share of what it rejects on held-out rows is bad.
MIN_PRECISION = 0.97
MIN_COVERED = 5
MAX_RULES = 12
MAX_TESTS = 3
THRESHOLDS = 32

_CONTINUATION = bytes(range(0x80, 0xC0))
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_DIGITS = b"0123456789"
_LETTERS = _UPPER + _UPPER.lower()

STATISTICS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_upper", "n_letters", "n_digits", "n_stops", "n_distinct",
)

# What the rules may test, from a struct (or table) of the counts with n_words > 0.
FEATURES = {
    "words": lambda c: c["n_words"],
    "chars_per_word": lambda c: c["word_chars"] / c["n_words"],
    "symbols_per_word": lambda c: c["n_symbols"] / c["n_words"],
    "dup_lines_per_word": lambda c: c["n_dup_lines"] / c["n_words"],
    "repeated_share": lambda c: c["n_repeat_words"] / c["n_words"],
    "upper_share": lambda c: c["n_upper"] / (c["n_letters"] + 1),
    "digits_per_char": lambda c: c["n_digits"] / c["word_chars"],
    "stops_per_word": lambda c: c["n_stops"] / c["n_words"],
    "distinct_share": lambda c: c["n_distinct"] / c["n_words"],
}


def count_repeated_words(words: list[bytes]) -> int:
    """Words that lie in a five-word window found at least twice in ``words``."""
    if len(words) <= WINDOW:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n = len(words) - WINDOW + 1
    windows = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    # Equal hashes only propose; the words themselves decide.
    starts = np.flatnonzero(np.isin(windows, twice))
    found = Counter(tuple(words[i : i + WINDOW]) for i in starts)
    covered = np.zeros(len(words), bool)
    for i in starts:
        if found[tuple(words[i : i + WINDOW])] > 1:
            covered[i : i + WINDOW] = True
    return int(covered.sum())


def _size_without(text: bytes, dropped: bytes) -> int:
    return len(text.translate(None, dropped))


def count_text(text: bytes | None) -> tuple[int, ...]:
    """The counts named in ``STATISTICS`` for one UTF-8 text."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    size = len(text)
    letters = size - _size_without(text, _LETTERS)
    return (
        len(words),
        _size_without(text, WHITE_SPACE + _CONTINUATION),
        size - _size_without(text, SYMBOLS),
        len(lines) - len(set(lines)),
        count_repeated_words(words),
        size - _size_without(text, _UPPER),
        letters,
        size - _size_without(text, _DIGITS),
        text.count(b".") + text.count(b"!") + text.count(b"?"),
        len(set(words)),
    )


@F.pandas_udf(StructType([StructField(name, LongType()) for name in STATISTICS]))
def _statistics(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([count_text(t) for t in texts], columns=STATISTICS, dtype="int64")


def text_statistics(text: Column) -> Column:
    """A struct with the counts of ``STATISTICS`` for a string column."""
    return _statistics.asNondeterministic()(text.cast("binary"))


@dataclass(frozen=True)
class Test:
    feature: str
    above: bool
    threshold: float

    def holds(self, x: pd.DataFrame) -> np.ndarray:
        values = x[self.feature].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold

    def column(self, counts: Column) -> Column:
        value = FEATURES[self.feature](counts)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Test, ...]


def _covers(rule: Rule, x: pd.DataFrame) -> np.ndarray:
    out = np.ones(len(x), bool)
    for test in rule:
        out &= test.holds(x)
    return out


def _grow(x: pd.DataFrame, bad: np.ndarray) -> Rule:
    """Add the test with the largest information gain until only bad rows are covered."""
    rule: Rule = ()
    inside = np.ones(len(x), bool)
    while len(rule) < MAX_TESTS and bad[inside].any() and not bad[inside].all():
        before = np.log2(bad[inside].mean())
        best, gain = None, 0.0
        for feature in x.columns:
            values = x[feature].to_numpy()
            edges = np.unique(np.quantile(values[inside], np.linspace(0, 1, THRESHOLDS)))
            for threshold in (edges[1:] + edges[:-1]) / 2:
                for above in (True, False):
                    test = Test(feature, above, float(threshold))
                    covered = inside & test.holds(x)
                    hits = bad[covered].sum()
                    if hits and (found := hits * (np.log2(hits / covered.sum()) - before)) > gain:
                        best, gain = test, found
        if best is None:
            break
        rule += (best,)
        inside &= best.holds(x)
    return rule


def _precision(rule: Rule, x: pd.DataFrame, bad: np.ndarray) -> tuple[float, int]:
    covered = _covers(rule, x)
    n = int(covered.sum())
    return (float(bad[covered].mean()) if n else 0.0), n


def _prune(rule: Rule, x: pd.DataFrame, bad: np.ndarray) -> Rule:
    """Drop final tests while the held-out precision does not fall."""
    while len(rule) > 1 and _precision(rule[:-1], x, bad)[0] >= _precision(rule, x, bad)[0]:
        rule = rule[:-1]
    return rule


def learn_decision_list(x: pd.DataFrame, bad: np.ndarray) -> list[Rule]:
    """Ordered rules that each reject documents; ``x`` has one column per feature."""
    held = np.arange(len(x)) % 3 == 0
    rules: list[Rule] = []
    while len(rules) < MAX_RULES and bad[~held].any():
        rule = _grow(x[~held], bad[~held])
        if not rule:
            break
        rule = _prune(rule, x[held], bad[held])
        precision, n = _precision(rule, x[held], bad[held])
        if n < MIN_COVERED or precision < MIN_PRECISION:
            break
        rules.append(rule)
        left = ~_covers(rule, x)
        x, bad, held = x[left], bad[left], held[left]
    return rules


def decision_expression(rules: list[Rule], counts: Column) -> Column:
    """One ordered CASE: FALSE if the base checks or a rule reject, else TRUE."""
    case = F.when(base_failed(counts), False)
    for rule in rules:
        case = case.when(reduce(and_, [test.column(counts) for test in rule]), False)
    return case.otherwise(True)


def base_failed(counts: Column) -> Column:
    """Too few words, or too many of them in repeated windows."""
    repeated = 100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    return (counts["n_words"] < MIN_WORDS) | repeated


def learn_from_labels(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> list[Rule]:
    """Rules learned from at most about ``training_rows`` labelled documents.

    ``labels`` has ``doc_id, quality`` (0 is bad).  Only the chosen ids, a
    bounded set, are broadcast to find their texts.
    """
    known = labels.filter("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    n = known.count()
    if n > training_rows:
        known = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(n)) < training_rows)
    counts = F.col("counts")
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(known), "doc_id")
        .select("doc_id", "quality", text_statistics(F.col("text")).alias("counts"))
        .filter(counts["n_words"] >= MIN_WORDS)
        .select("doc_id", "quality", *[make(counts).cast("double").alias(name) for name, make in FEATURES.items()])
        .toPandas()
        .sort_values(["doc_id", *FEATURES], ignore_index=True)
    )
    return learn_decision_list(rows[list(FEATURES)], (rows["quality"] == 0).to_numpy())


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with the structs ``_counts`` and ``_verdict`` (``base_failed``, ``kept``).

    ``docs`` has ``doc_id, text`` and any other columns.
    """
    rules = learn_from_labels(docs, labels)
    counts = F.col("_counts")
    verdict = F.struct(base_failed(counts).alias("base_failed"), decision_expression(rules, counts).alias("kept"))
    return docs.withColumn("_counts", text_statistics(F.col("text"))).withColumn("_verdict", verdict)


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns, whatever their names."""
    plain = docs.toDF(*[name if name in ("doc_id", "text") else f"column_{i}" for i, name in enumerate(docs.columns)])
    return judge_documents(plain, labels).filter("_verdict.kept").select(plain.columns).toDF(*docs.columns)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict for every row of ``documents``, learned from ``labels``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    judged = judge_documents(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return judged.select("doc_id", *[f"_counts.{name}" for name in STATISTICS[:5]], "_verdict.*")
