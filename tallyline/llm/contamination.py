"""Benchmark passages in documents, found by Wu-Manber search over words.

A passage is a window of ``WINDOW_WORDS`` consecutive words of a benchmark item; an item
with fewer words is a passage as a whole.  All passages of a length are searched
for together.  The searcher looks at the last few words of the window it stands on, the
block.  A shift table says how far the window can move before that block could lie in
any passage, so most words of a clean document are never looked at.  Where the shift is
zero, the passages that end in the block are compared with the text.

Texts are lower-cased (A-Z only).  Words are runs of ASCII letters, digits and
characters beyond ASCII.  NULL and empty texts have no words.  Items that share an id
count as one item; the passages of an item without an id are found but not named.

A benchmark of up to ``BLOCK_WORDS`` words is searched for in one pass.  A larger one
is divided into parts of about that size, one pass each, so a worker's tables stay bounded.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from tallyline.shared import materialize

WINDOW_WORDS = 10
SUFFIX_WORDS = 3
BLOCK_WORDS = 500_000
# Longer items are cut into overlapping pieces.
PIECE_WORDS = 5000

_WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100))
_LOWER = bytes(range(256)).lower()
_TO_WORDS = bytes(c if c in _WORD_BYTES else 0x20 for c in _LOWER)

FOUND = StructType([
    StructField("n_words", LongType()), StructField("starts", ArrayType(IntegerType())),
    StructField("ends", ArrayType(IntegerType())), StructField("items", ArrayType(StringType())),
])


def split_words(text: bytes | None) -> list[bytes]:
    """The lower-cased words of a UTF-8 text."""
    return (text or b"").translate(_TO_WORDS).split()


class WindowSearch:
    """Finds all passages of one length in a list of words."""

    def __init__(self, length: int, passages: dict[tuple[bytes, ...], set[str]]):
        self.length, self.size = length, min(SUFFIX_WORDS, length)
        self.farthest = length - self.size + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = defaultdict(dict)
        for passage, items in passages.items():
            for end in range(self.size, length + 1):
                block = passage[end - self.size : end]
                self.shifts[block] = min(self.shifts.get(block, self.farthest), length - end)
            self.ending[passage[length - self.size :]][passage] = items

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """(start, end, items) of every occurrence, in order."""
        length, size, farthest, shift = self.length, self.size, self.farthest, self.shifts.get
        end, last = length, len(words)
        while end <= last:
            block = tuple(words[end - size : end])
            step = shift(block, farthest)
            if step:
                end += step
                continue
            items = self.ending[block].get(tuple(words[end - length : end]))
            if items is not None:
                yield end - length, end, items
            end += 1


class PassageSearch:
    """Finds the passages of a set of item texts, given as (id, text) pairs."""

    def __init__(self, pieces: Iterable[tuple[str | None, str]], window: int):
        passages: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in pieces:
            words = tuple(text.encode().split(b" "))
            length = min(window, len(words))
            for start in range(len(words) - length + 1):
                passages[length][words[start : start + length]].update([] if item is None else [item])
        self.searches = [WindowSearch(length, found) for length, found in passages.items()]

    def search(self, text: bytes | None) -> tuple[int, list[int], list[int], list[str]]:
        """Number of words, starts and ends of the stretches inside passages, and items found."""
        words, items = split_words(text), set()
        starts, ends = [], []
        for found in self.searches:
            for start, end, names in found.find(words):
                items |= names
                if ends and starts[-1] <= start <= ends[-1]:
                    ends[-1] = max(end, ends[-1])
                else:
                    starts.append(start)
                    ends.append(end)
        return len(words), starts, ends, sorted(items)


@lru_cache(maxsize=1)
def _search(pieces: tuple[tuple[str | None, str], ...], window: int) -> PassageSearch:
    return PassageSearch(pieces, window)


def cut_items(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``item, words, n``: every item's words in pieces that share all but one of a window's words."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, text in zip(batch["item"], batch["text"]):
                words = split_words(text)
                starts = range(0, max(1, len(words) - window + 1), PIECE_WORDS) if words else []
                pieces = [words[i : i + PIECE_WORDS + window - 1] for i in starts]
                rows = [(item, b" ".join(piece).decode(), len(piece)) for piece in pieces]
                yield pd.DataFrame(rows, columns=["item", "words", "n"], dtype=object)

    rows = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    return rows.mapInPandas(cut, "item string, words string, n bigint")


def _found_in(text: Column, pieces: tuple[tuple[str | None, str], ...], window: int) -> Column:
    @F.pandas_udf(FOUND)
    def search(texts: pd.Series) -> pd.DataFrame:
        found = _search(pieces, window)
        return pd.DataFrame([found.search(t) for t in texts], columns=FOUND.names)

    return search.asNondeterministic()(text.cast("binary"))


def _covered(stretches: Column) -> Column:
    """Words inside any of the (start, end) stretches."""
    zero = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("done"))
    add = lambda total, s: F.struct(
        (total["n"] + F.greatest(s["end"] - F.greatest(s["start"], total["done"]), F.lit(0))).alias("n"),
        F.greatest(total["done"], s["end"]).alias("done"),
    )
    return F.aggregate(F.sort_array(stretches), zero, add)["n"]


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``doc_id, n_words, n_hit, items`` for every row of ``docs`` (``doc_id, text``).

    ``n_hit`` counts the words inside passages of ``benchmark`` (``item_id, text``), and
    ``items`` are the ids of the items they come from, in order of their text.
    """
    pieces = materialize(cut_items(benchmark, window), "passages")
    parts = max(1, -(-(pieces.agg(F.sum("n")).first()[0] or 0) // block_words))
    part = F.pmod(F.xxhash64("words"), F.lit(parts))
    rows = docs.select("doc_id", "text")
    if parts > 1:
        rows = materialize(rows.withColumn("row_no", F.monotonically_increasing_id()), "numbered")

    def search(number: int) -> DataFrame:
        chosen = tuple((r["item"], r["words"]) for r in pieces.filter(part == number).orderBy("item", "words").collect())
        kept = [name for name in rows.columns if name != "text"]
        return rows.select(*kept, _found_in(F.col("text"), chosen, window).alias("found")).select(*kept, "found.*")

    found = search(0)
    if parts > 1:
        every = reduce(DataFrame.unionByName, [materialize(search(i), "found") for i in range(parts)])
        joined = lambda name: F.flatten(F.collect_list(name)).alias(name)
        found = every.groupBy("row_no").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), *map(joined, FOUND.names[1:]))
    stretches = F.transform(F.arrays_zip("starts", "ends"), lambda s: F.struct(s["starts"].alias("start"), s["ends"].alias("end")))
    return found.select("doc_id", "n_words", _covered(stretches).alias("n_hit"), F.sort_array(F.array_distinct("items")).alias("items"))


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every row of ``documents`` that lie in passages of ``benchmark``, and whose they are."""
    docs, benchmark = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_passages(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
