import random
import re

import pytest

from tallyline.llm import contamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def slow_search(text, items, window=10):
    """(words, words inside passages, item ids) by comparing every position with every passage."""
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        passage = words_of(item_text)
        size = min(window, len(passage))
        for i in range(len(passage) - size + 1 if size else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == passage[i : i + size]:
                    hit.update(range(j, j + size))
                    found.update([] if item is None else [str(item)])
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_words", [10**6, 30])
def test_against_a_plain_search(spark, monkeypatch, block_words):
    monkeypatch.setattr(contamination, "PIECE_WORDS", 7)
    rng = random.Random(block_words)
    pick = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(["The", "of", "É1", "漢字", "x", "and"], k=n))
    items = [(i, pick(rng.choice([3, 9, 10, 11, 40]))) for i in range(12)]
    items += [(3, pick(12)), (None, pick(10)), (20, None), (21, "..."), (22, items[0][1])]
    texts = [None, "", " . ", "the " * 50]
    for _ in range(150):
        parts = [rng.choice([pick(rng.randint(1, 12)), rng.choice(items)[1] or "", "é1", "other words"]) for _ in range(rng.randint(1, 6))]
        texts.append(" ".join(parts))
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame([(*item, 1) for item in items], "item_id long, text string, doc_id int")
    found = contamination.find_passages(docs, benchmark, block_words=block_words)
    key = lambda row: (row[0], row[1], row[2], row[3])
    got = sorted([(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()], key=key)
    assert got == sorted([(i // 2, *slow_search(t, items)) for i, t in enumerate(texts)], key=key)
    assert any(r[2] for r in got) and any(r[1] and not r[2] for r in got)


def test_clean_text_is_mostly_skipped():
    passage = " ".join(f"w{i}" for i in range(30))
    search = contamination.PassageSearch([("1", passage)], 10)
    looked_up = []
    shifts = search.searches[0].shifts

    class Counting(dict):
        def get(self, *args):
            looked_up.append(args[0])
            return shifts.get(*args)

    search.searches[0].shifts = Counting()
    assert search.search(b"clean " * 80_000)[1:] == ([], [], [])
    assert len(looked_up) == 10_000 - 1


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "c")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    rows = contamination.find_passages(docs, nothing).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in rows] == [(None, 1, 0, []), (1, 2, 0, [])]
    assert contamination.find_passages(docs.limit(0), docs.toDF("item_id", "text")).count() == 0
