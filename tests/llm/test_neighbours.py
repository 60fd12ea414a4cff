import os

import numpy as np
import pytest

from tallyline.llm import neighbours


def test_probing_finds_every_code_within_the_radius():
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 256, (500, 8), np.uint8)
    codes[100:] = codes[:400] ^ (rng.random((400, 8)) < 0.3).astype(np.uint8)
    for radius in (1, 4, 9, 30, 64):
        distance = np.bitwise_count(codes[:40, None] ^ codes[None]).sum(axis=2)
        index = neighbours.index_substrings(codes, radius)
        assert (neighbours.probe(index, codes, codes[:40], radius) == (distance <= radius)).all()


def test_only_codes_from_the_index_are_compared(monkeypatch):
    compared, distances = [], neighbours.code_distances
    monkeypatch.setattr(neighbours, "code_distances", lambda c, q, row, query: compared.append(len(row)) or distances(c, q, row, query))
    codes = np.random.default_rng(1).integers(0, 256, (2000, 8), np.uint8)
    found = neighbours.probe(neighbours.index_substrings(codes, 4), codes, codes[:50], 4)
    assert found[range(50), range(50)].all() and 50 <= sum(compared) < 0.1 * found.size


def exact(x, ids, query, k):
    scores = (x * x[query]).sum(axis=1)
    order = [i for i in np.lexsort((ids, -scores)) if i != query][:k]
    return [(int(ids[i]), scores[i]) for i in order]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_recall_against_brute_force(spark, folder):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "embeddings.parquet"))
    rows = neighbours._usable(table).orderBy("vec_id").toPandas()
    x, ids = np.stack(rows["vector"]), rows["vec_id"].to_numpy()
    found = {}
    for r in neighbours.nearest_neighbours(table, "vec_id % 20 = 0").orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    wanted = {int(ids[i]): [j for j, _ in exact(x, ids, i, 20)] for i in np.flatnonzero(ids % 20 == 0)}
    assert found.keys() == wanted.keys() and all(len(v) == 20 for v in found.values())
    assert np.mean([len(set(found[i]) & set(wanted[i])) / 20 for i in wanted]) >= 0.9


def test_recall_when_ids_follow_clusters(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(12_000, 64))
    x[:1200] = np.repeat(rng.normal(size=(20, 64)), 60, axis=0) + 0.5 * rng.normal(size=(1200, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    ids = np.arange(len(x))
    table = spark.createDataFrame(list(zip(ids.tolist(), x.tolist())), "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, "vec_id % 50 = 0").toPandas().groupby("query_id")["vec_id"].apply(set)
    assert list(found.index) == list(range(0, len(x), 50))
    recall = [len(near & {j for j, _ in exact(x, ids, i, 20)}) / 20 for i, near in found.items()]
    assert np.mean(recall) >= 0.95


def test_keys_find_every_code_within_their_radius():
    rng = np.random.default_rng(2)
    codes = rng.integers(0, 256, (400, neighbours.CODE_BITS // 8), np.uint8)
    codes[200:] = codes[:200] ^ np.packbits(rng.random((200, neighbours.CODE_BITS)) < 0.08, axis=1)
    for bits in (16, 21):
        for flips in (0, 1):
            keys = [set(row) for row in neighbours.substring_keys(codes[200:], bits).tolist()]
            probes = neighbours.substring_keys(codes[:200], bits, flips).tolist()
            distance = np.bitwise_count(codes[:200] ^ codes[200:]).sum(axis=1)
            near = distance < neighbours.CODE_BITS // bits * (flips + 1)
            assert near.any() and all(keys[i] & set(probes[i]) for i in np.flatnonzero(near))


def test_clusters_are_found_through_the_index(spark, monkeypatch):
    rng = np.random.default_rng(3)
    x = np.repeat(rng.normal(size=(300, 64)), 40, axis=0) + 0.1 * rng.normal(size=(12_000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[6000:6100] = x[6000]  # copies, too few to crowd a key
    table = spark.createDataFrame(list(zip(range(len(x)), x.tolist())), "vec_id long, embedding array<double>")
    met, left, meet, search = [], [], neighbours.meet_codes, neighbours.search_index

    def counting(*args):
        pairs = meet(*args)
        met.append(pairs.count())
        return pairs

    def watched(*args):
        found = search(*args)
        left.append(found[1].count())
        return found

    monkeypatch.setattr(neighbours, "meet_codes", counting)
    monkeypatch.setattr(neighbours, "search_index", watched)
    found = neighbours.nearest_neighbours(table, "vec_id % 50 = 0").toPandas().groupby("query_id")["vec_id"].apply(set)
    recall = [len(near & {j for j, _ in exact(x, np.arange(len(x)), i, 20)}) / 20 for i, near in found.items()]
    compared = (sum(met) + left[0] * len(x)) / (240 * len(x))
    assert len(found) == 240 and np.mean(recall) >= 0.9 and compared < 0.1, (np.mean(recall), compared, met, left)


def test_crowded_keys_are_searched_another_way(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "KEY_ROWS", 30)
    rows = [(i, [1.0, 0.5, float(i > 80) * i]) for i in range(120)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, "vec_id = 40", k=45).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [i for i in range(120) if i != 40][:45]


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [-5.0, 0.0]), (4, [0.0, 0.0]), (5, None), (6, [nan, 1.0])]
    rows += [(7, [inf, 1.0]), (8, [1.0, None]), (9, [1.0]), (20, [0.5, 9.0]), (None, [1.0, 1.0]), (3, [-5.0, 0.0]), (40, [])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, block string")
    found = neighbours.nearest_neighbours(table, "vec_id % 20 = 0").orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in found] == [
        (0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 20, 0.5), (0, 4, 3, -5.0), (20, 1, 0, 0.5), (20, 2, 1, 0.5), (20, 3, 2, 0.5), (20, 4, 3, -2.5),
    ]
    assert neighbours.nearest_neighbours(table.limit(0), "vec_id = 0").count() == 0
    assert neighbours.nearest_neighbours(table.filter("vec_id = 0"), "vec_id = 0").count() == 0
