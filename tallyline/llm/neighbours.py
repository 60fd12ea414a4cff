"""Nearest neighbours by inner product, found through multi-index hashing.

Vectors get binary codes: signs after rotations that are learned from a bounded
sample (iterative quantization), so that the signs lose little.  Codes are cut into
substrings, and the index is a table with a row for each substring of each code, keyed
by its position and value.  If two codes differ in fewer bits than there are substrings, one
substring is equal; if in fewer than twice as many, one differs in at most one bit.

Each query first looks up its own substrings, then those with one flipped bit.  The codes it
meets are compared in full, and the vectors behind those within the radius are ranked by
their inner product.  Only vectors at a smaller angle than the last of ``k`` known ones can
still matter; the query is done once nearly all such vectors have codes within the radius.
How far distances stray from what the angle suggests is learned from the same sample.

Queries whose neighbours lie farther away need a radius at which they would have to look up
more substrings than there are codes.  For them, groups of queries are held in memory
and slices of the codes stream past, probed through an index of one-byte substrings, while
the radius of each query shrinks with its last known neighbour.  The same way serves
queries that meet a substring shared by more than ``KEY_ROWS`` codes, so neither a dense
cluster nor many copies of a vector fill up a task.

Vectors that are NULL, zero, or hold NULL or non-finite components take no part, nor
do those whose length is not the table's most common one, or rows without an id.
Rows that repeat an id count once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.shared import materialize

NEIGHBOURS = 20
QUERY_EVERY = 20

CODE_BITS = 256
SAMPLE_ROWS = 4096
SAMPLE_QUERIES = 256
ROTATION_STEPS = 15
# Share of near vectors in the sample that a radius taken from their angle must hold.
HELD = 0.97

# A substring has at least so many bits, and more in a large table.
KEY_BITS = 16
KEY_ROWS = 100
MOST_FLIPS = 1

QUERY_GROUP = 16_384
LEAST_TASKS = 24
QUERIES_AT_ONCE = 128
ROWS_AT_ONCE = 2048

FOUND = "query_id bigint, vec_id bigint, score double"
_DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


@dataclass(frozen=True)
class Coder:
    """Learned rotations, and the largest norm, which turns inner products into angles.

    ``margin`` is how many standard deviations a distance may lie above its expected value.
    """

    rotations: np.ndarray
    norm: float
    margin: float = 0.0

    def codes(self, x: np.ndarray) -> np.ndarray:
        """One row of code bytes per vector of the index."""
        rest = np.sqrt(np.maximum(self.norm**2 - (x * x).sum(axis=1), 0))
        return self._signs(np.column_stack([x, rest]))

    def query_codes(self, x: np.ndarray) -> np.ndarray:
        return self._signs(np.column_stack([x, np.zeros(len(x))]))

    def expected(self, scores: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Mean and standard deviation of the code distance at these inner products with ``query``."""
        cosines = scores / (self.norm * math.sqrt((query * query).sum()))
        share = np.arccos(np.clip(cosines, -1, 1)) / math.pi
        return CODE_BITS * share, np.sqrt(np.maximum(CODE_BITS * share * (1 - share), 1))

    def radius(self, score: float, query: np.ndarray) -> int:
        """The distance within which vectors of at least this inner product have their codes."""
        mean, deviation = self.expected(score, query)
        return int(np.clip(math.ceil(mean + self.margin * deviation), 1, CODE_BITS))

    def _signs(self, x: np.ndarray) -> np.ndarray:
        return np.packbits(x @ self.rotations > 0, axis=1)


def _rotation(x: np.ndarray, seed: int) -> np.ndarray:
    """A rotation after which the vectors lie close to the corners of a cube."""
    size = x.shape[1]
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
    for _ in range(ROTATION_STEPS):
        u, _, v = np.linalg.svd(np.where(x @ turn > 0, 1.0, -1.0).T @ x)
        turn = (u @ v).T
    return turn


def _scores(x: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products, rounded alike for equal vectors wherever they stand."""
    return (x * query).sum(axis=1)


def learn_coder(sample: np.ndarray, norm: float, k: int) -> Coder:
    """Rotations, and the margin that holds nearly all of the sample's near vectors."""
    wide = np.column_stack([sample, np.sqrt(np.maximum(norm**2 - (sample * sample).sum(axis=1), 0))])
    turns = [_rotation(wide, seed) for seed in range(math.ceil(CODE_BITS / wide.shape[1]))]
    coder = Coder(np.column_stack(turns)[:, :CODE_BITS], norm)
    codes, strays = coder.codes(sample), [np.zeros(1)]
    # Ids may follow the vectors' clusters, so the queries come from all over the sample.
    for i in np.random.default_rng(0).permutation(len(sample))[:SAMPLE_QUERIES]:
        scores = _scores(sample, sample[i])
        scores[i] = -np.inf
        best = np.argsort(-scores)[: min(k, len(sample) - 1)]
        mean, deviation = coder.expected(scores[best], sample[i])
        distances = _DISTANCE[codes[best], coder.query_codes(sample[i : i + 1])].sum(axis=1)
        strays.append((distances - mean) / deviation)
    return Coder(coder.rotations, norm, float(np.quantile(np.concatenate(strays), HELD)))


def index_substrings(codes: np.ndarray, radius: int) -> np.ndarray:
    """For every substring and each of its 256 values, the rows within reach as a bitmap."""
    reach = _DISTANCE <= radius // codes.shape[1]
    return np.stack([np.packbits(reach[:, column], axis=1) for column in codes.T])


def code_distances(codes: np.ndarray, queries: np.ndarray, row: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Differing bits of each pair of a code and a query, given by their positions."""
    distance = np.zeros(len(row), np.uint16)
    wide, wide_queries = (np.ascontiguousarray(c).view(np.uint64) for c in (codes, queries))
    for column, values in zip(wide.T, wide_queries.T):
        distance += np.bitwise_count(column[row] ^ values[query])
    return distance


def probe(index: np.ndarray, codes: np.ndarray, queries: np.ndarray, radius: int | np.ndarray) -> np.ndarray:
    """Boolean (queries x codes): which codes lie within ``radius`` of each query.

    ``radius`` may be a column with one radius per query, none above that of the index.
    """
    hits = np.bitwise_or.reduce([rows[values] for rows, values in zip(index, queries.T)])
    found = np.unpackbits(hits, axis=1, count=len(codes)).view(bool)
    query, row = np.nonzero(found)
    found[query, row] = code_distances(codes, queries, row, query) <= np.broadcast_to(radius, (len(queries), 1))[query, 0]
    return found


class GroupSearch:
    """The best ``k`` vectors seen so far for each query of a group."""

    def __init__(self, coder: Coder, k: int):
        self.coder, self.k = coder, k
        self.ids, self.vectors, self.best, self.radii = [], [], [], []

    def add_query(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids.extend(ids)
        self.vectors.extend(vectors)
        self.best.extend((np.empty(0, np.int64), np.empty(0)) for _ in ids)
        self.radii.extend(CODE_BITS for _ in ids)

    def add_rows(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        codes, indexes = self.coder.codes(vectors), {}
        # Queries of like radii share a probe, so a far one does not widen the others'.
        order = np.argsort(self.radii, kind="stable")
        for start in range(0, len(order), QUERIES_AT_ONCE):
            asked = order[start : start + QUERIES_AT_ONCE]
            queries, radii = np.stack([self.vectors[i] for i in asked]), np.array([self.radii[i] for i in asked])
            reach = radii[-1] // codes.shape[1]
            if reach not in indexes:
                indexes[reach] = index_substrings(codes, radii[-1])
            for i, rows in zip(asked, probe(indexes[reach], codes, self.coder.query_codes(queries), radii[:, None])):
                near = np.flatnonzero(rows)
                near = near[ids[near] != self.ids[i]]
                if len(near):
                    known_ids, known_scores = self.best[i]
                    found_ids = np.concatenate([known_ids, ids[near]])
                    scores = np.concatenate([known_scores, _scores(vectors[near], self.vectors[i])])
                    best = np.lexsort((found_ids, -scores))[: self.k]
                    self.best[i] = found_ids[best], scores[best]
                    if len(best) == self.k:
                        self.radii[i] = self.coder.radius(scores[best[-1]], self.vectors[i])

    def found(self) -> pd.DataFrame:
        ids, scores = zip(*self.best) if self.best else ([np.empty(0, np.int64)], [np.empty(0)])
        queries = np.repeat(np.array(self.ids, np.int64), [len(i) for i in ids] if self.best else 0)
        return pd.DataFrame({"query_id": queries, "vec_id": np.concatenate(ids), "score": np.concatenate(scores)})


def _usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` (doubles) of the vectors that take part."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.filter(F.col("vec_id").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0))
    return rows.dropDuplicates(["vec_id"])


def substring_keys(codes: np.ndarray, bits: int, flips: int = 0) -> np.ndarray:
    """One row per code: keys of its substrings, also of those with up to ``flips`` (0 or 1) bits flipped."""
    n = CODE_BITS // bits
    values = np.unpackbits(codes, axis=1)[:, : n * bits].reshape(len(codes), n, bits) @ (1 << np.arange(bits))
    masks = np.array([0] + [1 << i for i in range(bits if flips else 0)])
    return (((np.arange(n) << bits) | values)[:, :, None] ^ masks).reshape(len(codes), -1)


def _keyed(coder: Coder, bits: int, flips: int | None):
    """``vec_id, code, key``: a row for every key of every vector, as a query if ``flips`` is given."""

    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                vectors = np.stack(batch["vector"])
                codes = coder.codes(vectors) if flips is None else coder.query_codes(vectors)
                keys = substring_keys(codes, bits, flips or 0)
                words = pd.Series(list(np.ascontiguousarray(codes).view(np.int64)), dtype=object)
                rows = np.repeat(np.arange(len(batch)), keys.shape[1])
                yield pd.DataFrame({"vec_id": batch["vec_id"].to_numpy()[rows], "code": words[rows].to_numpy(), "key": keys.ravel()})

    return explode


KEYED = "vec_id bigint, code array<bigint>, key bigint"


def meet_codes(asked: DataFrame, index: DataFrame, coder: Coder, bits: int, flips: int) -> DataFrame:
    """``query_id, vec_id, distance`` of the codes that share a key with a query of ``asked``."""
    probes = asked.mapInPandas(_keyed(coder, bits, flips), KEYED).select(F.col("vec_id").alias("query_id"), F.col("code").alias("query"), "key")
    differing = F.zip_with("code", "query", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    distance = F.aggregate(differing, F.lit(0), lambda total, n: total + n)
    return probes.join(index, "key").filter("query_id != vec_id").select("query_id", "vec_id", distance.alias("distance"))


def search_index(rows: DataFrame, asked: DataFrame, coder: Coder, k: int, n: int) -> tuple[DataFrame, DataFrame]:
    """Neighbours (``FOUND``) of the queries that the index can answer, and the queries that are left."""
    bits = max(KEY_BITS, n.bit_length())
    # Of equal vectors only those with the smallest ids can be among the nearest.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    indexed = rows.withColumn("copy", copy).filter(F.col("copy") <= k + 1).select("vec_id", "vector")
    index = materialize(indexed.mapInPandas(_keyed(coder, bits, None), KEYED), "substrings")
    crowded = materialize(index.groupBy("key").count().filter(F.col("count") > KEY_ROWS).select("key"), "crowded")
    index = index.join(crowded, "key", "left_anti")
    done = asked.sparkSession.createDataFrame([], FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                scores = (np.stack(batch["vector"]) * np.stack(batch["query"])).sum(axis=1)
                yield batch[["query_id", "vec_id"]].assign(score=scores)

    def reach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            radii = [coder.radius(last, query) for last, query in zip(batch["last"], batch["vector"])]
            yield batch[["query_id"]].assign(radius=np.array(radii, np.int64))

    for flips in range(MOST_FLIPS + 1):
        radius = CODE_BITS // bits * (flips + 1) - 1
        queries = asked.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
        near = meet_codes(asked, index, coder, bits, flips).filter(F.col("distance") <= radius).select("query_id", "vec_id").distinct()
        scored = near.join(queries, "query_id").join(rows.select("vec_id", "vector"), "vec_id").mapInPandas(score, FOUND)
        best = materialize(scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k), "near")
        full = best.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("last")).join(asked, "vec_id")
        certain = full.withColumnRenamed("vec_id", "query_id").mapInPandas(reach, "query_id bigint, radius bigint").filter(F.col("radius") <= radius)
        blind = asked.mapInPandas(_keyed(coder, bits, flips), KEYED).join(crowded, "key", "left_semi").select(F.col("vec_id").alias("query_id"))
        certain = materialize(certain.join(blind, "query_id", "left_anti").select("query_id"), "certain")
        done = done.unionByName(best.join(certain, "query_id", "left_semi").drop("rank"))
        asked = materialize(asked.join(certain.withColumnRenamed("query_id", "vec_id"), "vec_id", "left_anti"), "left")
    return done, asked


def nearest_neighbours(vectors: DataFrame, queries: str, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found for rows that meet ``queries``.

    ``vectors`` has ``vec_id, embedding``; ``queries`` is a condition on ``vec_id``.
    """
    spark = vectors.sparkSession
    rows = materialize(_usable(vectors), "vectors")
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows = rows.filter(F.size("vector") == common["size"])
    n = common["count"]
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    norm = math.sqrt(rows.agg(F.max(squares)).first()[0])
    sample = rows if n <= SAMPLE_ROWS else rows.filter(F.pmod(F.xxhash64("vec_id"), F.lit(n)) < SAMPLE_ROWS)
    coder = learn_coder(np.array([r["vector"] for r in sample.orderBy("vec_id").collect()]), norm, k)

    answered, asked = search_index(rows, rows.filter(queries), coder, k, n)
    groups = max(1, math.ceil(asked.count() / QUERY_GROUP))
    slices = math.ceil(LEAST_TASKS / groups)
    dealt = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = asked.withColumn("group", dealt(groups, 1)).withColumn("slice", every(slices)).withColumn("indexed", F.lit(False))
    index = rows.withColumn("slice", dealt(slices, 2)).withColumn("group", every(groups)).withColumn("indexed", F.lit(True))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, task = None, GroupSearch(coder, k)
        for batch in batches:
            for (group, part, indexed), rows in batch.groupby(["group", "slice", "indexed"]):
                if (group, part) != current:
                    yield task.found()
                    current, task = (group, part), GroupSearch(coder, k)
                ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["vector"])
                add = task.add_rows if indexed else task.add_query
                for start in range(0, len(ids), ROWS_AT_ONCE):
                    add(ids[start : start + ROWS_AT_ONCE], vectors[start : start + ROWS_AT_ONCE])
        yield task.found()

    # Within a slice the queries come first.
    tasks = asked.unionByName(index).repartition(groups * slices, "group", "slice")
    near = tasks.sortWithinPartitions("group", "slice", "indexed").mapInPandas(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    near = near.unionByName(answered).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return materialize(near, "neighbours").select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The nearest ``embeddings`` of every row whose id is divisible by ``QUERY_EVERY``."""
    return nearest_neighbours(spark.read.parquet(f"{tables}/embeddings.parquet"), f"vec_id % {QUERY_EVERY} = 0")
