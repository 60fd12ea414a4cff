"""How the sources of a language differ in their words.

For every language, documents become sparse vectors of term counts, and the vectors of
each source are summed.  The language's vocabulary are the terms that at least
``MIN_DOCUMENTS`` of its documents hold.  It has no upper size, so it is kept as a table
with one row per term, never on one machine.

A term's share in a source is counted in billionths, with two added to every count.  Two
sources are compared by ``(p - q)^2 / (p + q)``, rounded down, over all terms.  Only terms
that one of the two holds are evaluated one by one; all others have the same value.
Each source is also compared with its whole language, which gives the terms typical of it.

Terms are runs of ASCII letters and characters beyond ASCII; only A-Z are lower-cased.
A NULL language or source counts as an empty name, a NULL text as an empty text.  A
source without terms is compared like any other.  Repeated rows count each time.

The totals of every source are held by the driver and each task: one number for each,
while the result has a row for each pair of them.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.shared import materialize

MIN_DOCUMENTS = 10
TOP_TERMS = 10

# Distinct terms per source that a task counts before it hands them on.
COUNTED = 400_000
TERMS_AT_ONCE = 2048

_LETTERS = b"abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100))
_TO_TERMS = bytes(c if c in _LETTERS else 0x20 for c in bytes(range(256)).lower())

RESULT = "lang string, source string, part string, item string, value bigint, seen bigint"


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, source, term, n, docs``: sums of the documents' count vectors, some terms more than once."""
    counts: dict[tuple[str, str], Counter] = defaultdict(Counter)
    docs: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def summed() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in counts.items():
            columns = [
                pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), pa.array(list(terms), pa.binary()).cast(pa.string()),
                pa.array(terms.values(), pa.int64()), pa.array(map(docs[lang, source].__getitem__, terms), pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])
        counts.clear()
        docs.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(name).to_pylist() for name in ("lang", "source", "text"))):
            terms = text.translate(_TO_TERMS).split()
            counts[lang, source].update(terms)
            docs[lang, source].update(set(terms))
        if sum(map(len, counts.values())) > COUNTED:
            yield from summed()
    yield from summed()


def build_vocabulary(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang, term, sources, counts``: every kept term with its count in each source that has it."""
    counts = docs.mapInArrow(count_terms, "lang string, source string, term string, n bigint, docs bigint")
    # Dealt by term once, the counts need no further shuffle.
    sums = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = sums.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("found"))
    kept = terms.filter(F.col("docs") >= min_documents)
    return kept.select("lang", "term", F.col("found.source").alias("sources"), F.col("found.n").alias("counts"))


def shares(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """``1 + 1000000000 * counts // total`` by long division, which no count overflows."""
    share, rest = 0, counts
    for step in (10_000, 10_000, 10):
        digits, rest = np.divmod(rest * step, total)
        share = share * step + digits
    return 1 + share


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


@dataclass(frozen=True)
class Language:
    """Sources of a language in order, the terms counted in each, and the size of its vocabulary."""

    sources: list[str]
    sizes: np.ndarray
    vocabulary: int

    def share(self, counts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        return shares(counts + 2, sizes + 2 * self.vocabulary)

    def compare(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sums over the terms (columns) that source i, or i and a later source j, hold; and their number."""
        p, held = self.share(counts, self.sizes[:, None]), counts > 0
        values, seen = np.zeros((2, len(p), len(p)), np.int64)
        for i, row in enumerate(held):
            terms = np.flatnonzero(row)
            # A term of both sources is counted from the earlier one.
            own = ~held[:, terms]
            own[i:] = True
            values[i] = np.where(own, divergence(p[i, terms], p[:, terms]), 0).sum(axis=1)
            seen[i] = own.sum(axis=1)
        return values, seen


def _read_languages(docs: DataFrame, terms: DataFrame) -> dict[str, Language]:
    sizes = terms.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("x")).groupBy("lang", F.col("x.sources").alias("source"))
    rows = docs.select("lang", "source").distinct().join(sizes.agg(F.sum("x.counts").alias("size")), ["lang", "source"], "left")
    vocabularies = {r["lang"]: r["count"] for r in terms.groupBy("lang").count().collect()}
    groups = defaultdict(list)
    for r in rows.collect():
        groups[r["lang"]].append((r["source"], r["size"] or 0))
    return {
        lang: Language([s for s, _ in found], np.array([n for _, n in found], np.int64), vocabularies.get(lang, 0))
        for lang, found in ((lang, sorted(found)) for lang, found in groups.items())
    }


def _compare_terms(languages: dict[str, Language], top: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in RESULT.split(", ")]
        sums = {lang: np.zeros((2, len(x.sources), len(x.sources)), np.int64) for lang, x in languages.items() if x.vocabulary}
        places = {lang: {source: i for i, source in enumerate(x.sources)} for lang, x in languages.items()}
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                language = languages[lang]
                for start in range(0, len(rows), TERMS_AT_ONCE):
                    part = rows.iloc[start : start + TERMS_AT_ONCE]
                    counts = np.zeros((len(language.sources), len(part)), np.int64)
                    place = [places[lang][source] for sources in part["sources"] for source in sources]
                    counts[place, np.repeat(np.arange(len(part)), part["sources"].map(len))] = np.concatenate(part["counts"].tolist())
                    sums[lang] += language.compare(counts)
                    q = language.share(counts.sum(axis=0), language.sizes.sum())
                    p = language.share(counts, language.sizes[:, None])
                    for i, source in enumerate(language.sources):
                        typical = np.flatnonzero((counts[i] > 0) & (p[i] > q))
                        found = zip((-divergence(p[i, typical], q[typical])).tolist(), part["term"].iloc[typical])
                        best = sorted(found, key=lambda x: (x[0], x[1].encode()))[:top]
                        yield pd.DataFrame([(lang, source, "term", term, -value, 0) for value, term in best], columns=names)
        for lang, (values, seen) in sums.items():
            pairs = [(a, b, i, j) for i, a in enumerate(languages[lang].sources) for j, b in enumerate(languages[lang].sources) if i != j]
            yield pd.DataFrame([(lang, a, "pair", b, values[i, j] + values[j, i], seen[i, j] + seen[j, i]) for a, b, i, j in pairs], columns=names)

    return compare


def compare_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for ``docs`` (``text, lang, source``).

    Part ``pair`` has every other source of the language, part ``term`` the ``top`` terms
    that the source uses more than its language; the largest value has rank 1.
    """
    name = lambda column: F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)
    docs = docs.select(name("lang"), name("source"), name("text").cast("binary").alias("text"))
    terms = materialize(build_vocabulary(docs, min_documents), "terms")
    languages = _read_languages(docs, terms)
    # The share of a term that a source lacks; without a vocabulary no pair differs.
    unused = lambda x: x.share(np.zeros_like(x.sizes), x.sizes) if x.vocabulary else np.ones_like(x.sizes)
    groups = [(lang, s, x.vocabulary, int(p)) for lang, x in languages.items() for s, p in zip(x.sources, unused(x))]
    found = materialize(terms.mapInPandas(_compare_terms(languages, top), RESULT), "compared")
    sums = found.filter("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"))
    groups = docs.sparkSession.createDataFrame(groups, "lang string, source string, vocabulary bigint, p bigint")
    others = groups.select("lang", F.col("source").alias("item"), F.col("p").alias("q"))
    pairs = groups.join(others, "lang").filter("source != item").withColumn("unseen", F.expr("(p - q) * (p - q) div (p + q)"))
    value = F.coalesce("value", F.lit(0)) + (F.col("vocabulary") - F.coalesce("seen", F.lit(0))) * F.col("unseen")
    pairs = pairs.join(sums, ["lang", "source", "item"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", value.alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    typical = found.filter("part = 'term'").select(pairs.columns).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(typical)


def document_source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """How the sources of ``documents`` differ within each language."""
    return compare_sources(spark.read.parquet(f"{tables}/documents.parquet"))
