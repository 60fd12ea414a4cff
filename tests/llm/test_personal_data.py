"""All names, numbers and addresses in these texts are made up for the tests."""

import hashlib
import random
import re
import time

import pandas as pd

from tallyline.llm import personal_data as pii

CARD = "4111 1111 1111 1111"


def spans(text):
    return [(pii.KINDS[k], text[a:b]) for k, a, b, certain, _ in pii.find_candidates(text) if certain]


def test_fixed_patterns():
    assert spans(f"é a.b@mail.example.com, 10.0.0.255, {CARD}, +1 (643) 555-5742.") == [
        ("email", "a.b@mail.example.com"), ("ip", "10.0.0.255"), ("card", CARD), ("phone", "+1 (643) 555-5742"),
    ]
    assert spans("10.0.0.256 a@b 4111111111111112 +12345678, 10.0.0") == []
    assert spans("1.2.3.4.5") == [("ip", "1.2.3.4")]
    assert spans(None) == spans("") == spans("x" * 200_000) == []


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def slow_spans(text):
    """Fixed spans by one plain pattern per kind and its rule."""
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
            if {
                "email": True, "ip": all(int(n) <= 255 for n in m[0].split(".") if kind == "ip"),
                "card": 13 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 9 <= len(digits) <= 15,
            }[kind]:
                out.append((kind, m.start(), m.end()))
    return out


def test_fixed_spans_on_random_texts():
    rng = random.Random(4)
    pieces = ["@", ".", "a", "b_", "-", " ", "+", "+1", "12", "255", "256", "007", "(", "é", "@b.c", "x@", "4111 1111 1111 111", "1", "0", "a@b.c_d@e.f", "\n"]
    found = 0
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        got = [(pii.KINDS[k], a, b) for k, a, b, certain, _ in pii.find_candidates(text) if certain]
        assert got == slow_spans(text), text
        found += len(got)
    assert found > 5000


def test_long_runs_take_seconds():
    million = 1_000_000
    for text in ("7" * million, "x" * million + "1", "0" * 5000 + ".1.2.3", "1." * million, "x@" * million, "a." * million + "@", "+1" + " (" * million, "0" * million + ".1.2.3"):
        start = time.monotonic()
        found = [c[:3] for c in pii.find_candidates(text) if c[3]]
        assert time.monotonic() - start < 20, text[:10]
        assert found == ([(1, 0, len(text))] if text.endswith(".1.2.3") else [(1, i, i + 7) for i in range(0, 2 * million - 7, 8)] if text[:2] == "1." else [])


def test_learned_spans_and_odd_rows(spark):
    rng = random.Random(1)
    rows = []
    for i in range(600):
        digits = "".join(rng.choices("123456789", k=15))
        good = next(digits + c for c in "0123456789" if pii.passes_luhn(digits + c))
        bad = digits + str((int(good[-1]) + 3) % 10)
        rows.append((i, f"pay with {good if i % 2 else bad} now", "x"))
    dotted = ".".join(["4111", "1111", "1111", "1111"])
    rows += [(1000, f"pay with {dotted} now", "x"), (1001, None, "x"), (1001, "", "x"), (None, CARD, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    out = {r.doc_id: r for r in pii.scan_personal_data(docs).collect()}
    assert len(out) == 603
    assert all(out[i].spans == ("card:9:25" if i % 2 else "") and out[i].n_card == i % 2 for i in range(600))
    assert out[1].base_sha256 == hashlib.sha256(b"card:9:25").hexdigest()
    assert out[1000].n_card == 0 and out[1000].spans == f"card:9:{9 + len(dotted)}"
    assert out[1001].spans == "" and out[None].spans == f"card:0:{len(CARD)}"


def test_common_unusual_formats_are_found(spark):
    rng = random.Random(2)
    number = lambda n: "".join(rng.choices("23456789", k=n))
    texts, wanted = [], []
    for i in range(400):
        texts += [f"so +1 ({number(3)}) {number(3)}-{number(4)} it is", f"so user{i}@mail.example.com it is", f"build {number(8)} of 2024-01-15 10 is {number(20)}"]
        wanted += ["phone:3:20", f"email:3:{24 + len(str(i))}", ""]
        texts += [f"so ({number(3)}) {number(3)}-{number(4)} it is", f"so jane{i} [at] example.com, it is"]
        wanted += ["phone:3:17", f"email:3:{24 + len(str(i))}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in pii.scan_personal_data(docs).collect()}
    missed = [(texts[i], w, found[i]) for i, w in enumerate(wanted) if found[i] != w]
    assert len(missed) <= 0.02 * len(texts), missed[:5]


def test_other_numbers_are_left_alone(spark):
    rng = random.Random(3)
    number = lambda n: "".join(rng.choices("23456789", k=n))
    texts = [f"call +1 ({number(3)}) {number(3)}-{number(4)} now or +1 {number(3)} {number(3)} {number(4)}" for _ in range(600)]
    others = [f"invoice {number(4)}-{number(6)} is due" for _ in range(100)]
    others += [f"see 978-{number(1)}-{number(2)}-{number(6)}-{number(1)} for more" for _ in range(100)]
    others += ["scores " + " ".join(str(rng.randint(1, 40)) for _ in range(8)) + " today" for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts + others)), "doc_id long, text string")
    found = [r for r in pii.scan_personal_data(docs).collect() if r.doc_id >= len(texts) and r.spans]
    # Some of these numbers pass as cards by the fixed pattern and its check digit.
    marked = [r.doc_id for r in found if len(r.spans.split(",")) > r.n_card]
    assert len(marked) <= 0.02 * len(others), [others[i - len(texts)] for i in marked[:5]]


def test_rare_kind_is_learned_among_many_spans_of_another(spark):
    rng = random.Random(5)
    texts = [" and ".join(".".join(str(rng.randint(0, 255)) for _ in range(4)) for _ in range(100)) for _ in range(1000)]
    for _ in range(300):
        digits = "".join(rng.choices("123456789", k=15))
        texts.append("pay with " + next(digits + c for c in "0123456789" if pii.passes_luhn(digits + c)) + " now")
    texts.append("pay with 4111.1111.1111.1111 now")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert pii.scan_personal_data(docs).filter(f"doc_id = {len(texts) - 1}").first().spans == "card:9:28"


def test_thresholds_count_all_examples_of_a_row():
    rows = pd.DataFrame({"kind": 0, "certain": [40, 1, 0], "n": [40, 1, 50], "score": [0.9, 0.8, 0.1]})
    assert pii.calibrate(rows) == {0: 0.8}
    assert pii.calibrate(rows.assign(n=[41, 1, 50])) == {}


def test_thresholds_need_reliable_scores():
    mixed = pd.DataFrame({"kind": 0, "certain": [1, 0] * 50, "score": 0.9})
    clear = pd.DataFrame({"kind": 1, "certain": [1] * 50 + [0] * 50, "score": [0.8] * 50 + [0.1] * 50})
    assert pii.calibrate(pd.concat([mixed, clear])) == {1: 0.8}


def test_empty_table(spark):
    assert pii.scan_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
