"""Generated inputs: tokens and byte order against plain Python."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.operators.ordering import sort_by_text_key
from tallyline.operators.tokenize import tokenize_words

PIECES = [" ", "\t", "\n", "\r", "\f", "\x0b", "\xa0", "　", "a", "B", "é", "漢", "🙂", ",", "0", "ﬁ", "  "]


def generated(strategy, count):
    out = []

    @settings(max_examples=count, deadline=None, database=None)
    @given(strategy)
    def gather(value):
        out.append(value)

    gather()
    return out


def test_tokens_match_python(spark):
    texts = generated(st.lists(st.sampled_from(PIECES), max_size=15).map("".join), 300)
    rows = [(i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "line_no bigint, line string")
    got = {}
    for r in tokenize_words(df, "line", keep=["line_no"]).collect():
        got.setdefault(r.line_no, []).append((r.pos, r.word))
    for i, text in rows:
        want = re.findall(r"[^ \t\n\r\f]+", text)
        assert [w for _, w in sorted(got.get(i, []))] == want, repr(text)


def test_byte_order_matches_python(spark):
    alphabet = st.sampled_from(["0", "1", "9", " ", "a", "Z", "é", "０", "１", "ａ", "漢", "🙂", "\t"])
    keys = generated(st.lists(alphabet, min_size=0, max_size=6).map("".join), 300)
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    rows = sort_by_text_key(df, "k").collect()
    want = sorted(set(keys), key=lambda k: k.encode("utf-8"))
    assert [r.key for r in sorted(rows, key=lambda r: r.pos)] == want
    assert sorted(r.pos for r in rows) == list(range(1, len(want) + 1))
