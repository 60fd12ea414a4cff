import random
from collections import defaultdict

import xxhash
from pyspark.sql import functions as F

from tallyline.llm import simhash
from tallyline.llm.components import smallest_reachable


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in words.replace("\t", " ").replace("\n", " ").replace("\r", " ").replace("\x0b", " ").replace("\x0c", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(codes):
    """{code: smallest id reachable} from {id: code}, comparing all pairs."""
    parent = {i: i for i in codes}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in codes:
        for j in codes:
            if (codes[i] ^ codes[j]).bit_count() <= 3:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: root(i) for i in codes}


TEXTS = ["a b c d", "A B C D", "", None, "one", " \t\n", "é É É x", "no-break\xa0space here ok", "w " * 3000, "a b"]


def test_fingerprints_match_a_plain_version():
    for text in TEXTS:
        raw = None if text is None else text.encode()
        assert simhash.fingerprint(raw) % (1 << 64) == slow_fingerprint(text)


def test_links_equal_all_pairs(spark):
    rng = random.Random(5)
    codes = {}
    for i in range(150):
        base = rng.getrandbits(64) if i % 3 == 0 or not codes else codes[rng.choice(list(codes))]
        for bit in rng.sample(range(64), rng.choice([1, 2, 3, 3, 4, 5])):
            base ^= 1 << bit
        codes[i] = base
    signed = [(i, c - (1 << 64) if c >> 63 else c) for i, c in codes.items()]
    table = spark.createDataFrame(signed, "value long, node long")
    links = simhash.link_fingerprints(table.select(F.col("node").alias("fp")).distinct())
    found = {r.node: r.smallest for r in smallest_reachable(links, table.groupBy("node").agg(F.min("value").alias("value"))).collect()}
    expected = slow_groups(codes)
    assert {i: found.get(c, i) for i, c in signed} == expected
    assert len(set(expected.values())) < len(codes)


def test_groups_of_odd_rows(spark):
    rows = list(enumerate(TEXTS)) + [(3, None), (None, "a b c d"), (None, "nothing else like it")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fp", F.lit("clash"))
    found = defaultdict(set)
    for r in simhash.group_near_duplicates(docs).collect():
        found[r.doc_id].add(r.component_id)
    assert found[0] == found[1] == {0} and found[3] == found[5] == found[2] == {2}
    assert found[None] == {0, None}


def test_one_row_of_each_group_stays(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    rows += [(3, None), (7, "a different text under an id in use"), (None, "a b c d"), (None, "nothing else like it"), (None, "nothing else like it")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for name in ("key", "row", "fp", "a.b"):
        docs = docs.withColumn(name, F.lit("clash"))
    groups = slow_groups({i: slow_fingerprint(t) for i, (_, t) in enumerate(rows)})
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    firsts = [min((rows[j] for j in groups if groups[j] == g), key=lambda r: (r[0] is None, r[0] or 0)) for g in set(groups.values())]
    assert sorted(str(r[:2]) for r in kept.collect()) == sorted(map(str, firsts))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.group_near_duplicates(docs).count() == 0
    assert simhash.keep_one_of_each_group(docs).count() == 0


def test_chains_are_one_component(spark):
    n = 400
    links = spark.range(n - 1).selectExpr("id AS a", "id + 1 AS b")
    values = spark.range(n).selectExpr("id AS node", "id + 7 AS value")
    assert {r.smallest for r in smallest_reachable(links, values).collect()} == {7}
