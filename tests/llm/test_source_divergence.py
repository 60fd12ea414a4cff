import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyline.llm import source_divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def slow_comparison(rows, least, top):
    """The result by plain integer arithmetic over every term and pair."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang in docs:
        kept = sorted(t for t, n in docs[lang].items() if n >= least)
        groups = {s: {t: c[t] for t in kept} for (x, s), c in counts.items() if x == lang}
        whole = {t: sum(g[t] for g in groups.values()) for t in kept}
        share = lambda g, t: 1 + 1_000_000_000 * (g[t] + 2) // (sum(g.values()) + 2 * len(kept))
        f = lambda p, q: (p - q) ** 2 // (p + q)
        for source, group in groups.items():
            pairs = [(sum(f(share(group, t), share(other, t)) for t in kept), item) for item, other in groups.items() if item != source]
            typical = [(f(share(group, t), share(whole, t)), t) for t in kept if group[t] and share(group, t) > share(whole, t)]
            for part, found, most in (("pair", pairs, None), ("term", typical, top)):
                ordered = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                out += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ordered, 1)]
    return sorted(out)


@pytest.mark.parametrize("counted", [400_000, 20])
def test_against_plain_arithmetic(spark, monkeypatch, counted):
    monkeypatch.setattr(source_divergence, "COUNTED", counted)
    monkeypatch.setattr(source_divergence, "TERMS_AT_ONCE", 3)
    rng = random.Random(counted)
    words = ["The", "the", "of", "Élan", "élan", "漢字", "a1b", "x", "y-z", "and", "rare", "if"]
    rows = [(" ".join(rng.choices(words, range(12, 0, -1), k=rng.randint(0, 30))), rng.choice(["en", "de", None]), rng.choice("abcd")) for _ in range(150)]
    rows += [(None, "en", "silent"), ("1 2 3", "en", None), ("once only", "xx", "a"), (None, "xx", "b"), ("the of", "yy", "alone")] + rows[:5]
    docs = spark.createDataFrame([(*r, i, "t") for i, r in enumerate(rows)], "text string, lang string, source string, value long, term string")
    found = source_divergence.compare_sources(docs, min_documents=8, top=3).collect()
    assert sorted((r.lang, r.source, r.part, r["item"], r.value, r["rank"]) for r in found) == slow_comparison(rows, 8, 3)


def test_shares_of_huge_counts():
    for count, total in ((3, 7), (10**13, 10**13 + 7), (123_456_789_012, 5 * 10**14), (2, 9 * 10**14)):
        assert source_divergence.shares(np.array([count]), total)[0] == 1 + 10**9 * count // total


def test_empty_table(spark):
    assert source_divergence.compare_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
