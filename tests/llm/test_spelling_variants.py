import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tallyline.llm import spelling_variants

RUN = re.compile("[A-Za-zÀ-ÿ]+")


def is_near(a, b):
    """Whether one inserted, deleted or replaced character makes two different words equal."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def slow_groups(texts, min_chars, min_count):
    counts = Counter(w for t in texts for w in RUN.findall("".join(c.lower() if c.isascii() else c for c in t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= min_chars and n >= min_count}
    near = {w: [v for v in counts if is_near(v, w)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best is not None and counts[best] >= 2 * counts[word] else None
    rows = []
    for word in counts:
        root = word
        while form[root] is not None:
            root = form[root]
        rows.append((word, counts[word], len(near[word]), form[word], counts.get(form[word]), root))
    return sorted(rows)


@pytest.mark.parametrize("most_words", [1, 3, 16])
def test_near_words_always_share_a_key(monkeypatch, most_words):
    monkeypatch.setattr(spelling_variants, "MOST_WORDS", most_words)
    rng = random.Random(most_words)
    for letters, longest in (("ab", 9), ("abc", 12), ("abcdefgh", 14), ("hé", 30)):
        words = sorted({"".join(rng.choices(letters, k=rng.randint(1, longest))) for _ in range(300)} | {"ha" * n for n in range(3, 12)})
        counts = Counter(gram for word in words for gram in spelling_variants.all_grams(word))
        lists = defaultdict(set)
        for word in words:
            for key in spelling_variants.index_keys(word, {g: n for g in spelling_variants.all_grams(word) if (n := counts[g]) > 1}):
                lists[key].add(word)
        met = {pair for found in lists.values() for pair in combinations(sorted(found), 2)}
        assert {pair for pair in combinations(words, 2) if is_near(*pair)} <= met


def test_lists_stay_short():
    rng = random.Random(5)
    words = {"".join(rng.choices(["tion", "ment", "re", "con", "a", "st"], k=6)) for _ in range(20_000)}
    counts = Counter(gram for word in words for gram in spelling_variants.all_grams(word))
    lists = Counter(
        key for w in words
        for key in set(spelling_variants.index_keys(w, {g: counts[g] for g in spelling_variants.all_grams(w) if counts[g] > 1}))
    )
    assert max(counts.values()) > 5000 and max(lists.values()) <= 26


def test_groups_against_all_pairs(spark):
    rng = random.Random(1)
    stems = ["".join(rng.choices("abcdeé", k=rng.randint(3, 9))) for _ in range(60)]
    texts = [None, "", "漢字 12", "x" * 30_000 + " " + "x" * 30_001]
    for _ in range(400):
        words = []
        for stem in rng.choices(stems, range(60, 0, -1), k=20):
            at = rng.randrange(len(stem))
            words.append(rng.choice([stem] * 6 + [stem[:at] + stem[at + 1 :], stem[:at] + "E" + stem[at:], stem.upper()]))
        texts.append(rng.choice([" ", "-", "1", "ā"]).join(words))
    texts += texts[-3:]
    docs = spark.createDataFrame([(t, 1, "w") for t in texts], "text string, n int, word string")
    found = sorted(tuple(r) for r in spelling_variants.group_variants(docs, min_chars=4, min_count=2).collect())
    assert found == slow_groups(texts, 4, 2)
    assert len({row[5] for row in found}) < len(found) and any(row[3] not in (None, row[5]) for row in found)


def test_very_long_regular_words():
    keys = spelling_variants.index_keys("ha" * 100_000, {g: 99 for g in spelling_variants.all_grams("ha" * 10)})
    assert 200_000 < len(keys) < 500_000


def test_empty_table(spark):
    assert spelling_variants.group_variants(spark.createDataFrame([], "text string")).count() == 0
