"""All credentials in these texts are made up for the tests."""

import hashlib
import random
import re

from tallyline.llm import secrets

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def slow_spans(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return ",".join(f"{['assign', 'access', 'hex'][k]}:{a}:{b}" for a, k, b in sorted(found))


PIECES = [
    "token = ", "token:", "secret:", "API_KEY='", "passwd=", "abcdefgh1", "short", "0123456789abcdef" * 2, "AKIA", "ABCDEFGH1234",
    "é😀 ", "\n", " ", '"', "word ", "deadbeef", "AKIAAKIA",
]
KEY = "wJalrXUtnFEMIK7MDENGbPxRfiCYEXAMPLEKEY12"


def test_strong_spans_match_a_plain_scan(spark):
    rng = random.Random(3)
    texts = [None, "", "x" * 100_000 + " token = abcdefgh12 " + "y" * 1000]
    texts += ["".join(rng.choices(PIECES, k=rng.randint(1, 25))) for _ in range(300)]
    docs = spark.createDataFrame([(i // 2, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, kind string")
    found = sorted((r.doc_id, r.base_sha256) for r in secrets.scan_secrets(docs).collect())
    assert found == sorted((i // 2, hashlib.sha256(slow_spans(t).encode()).hexdigest()) for i, t in enumerate(texts))


def test_weak_parts_count_only_together(spark):
    near = f"client_id = acme.42 then {KEY} at https://api.example.com/v1"
    far = "client_id = acme.42 " + "word " * 60 + KEY + " word" * 60 + " https://api.example.com/v1"
    docs = spark.createDataFrame([(1, near), (2, far), (3, KEY), (4, "see https://example.com/a")], "doc_id long, text string")
    found = {r.doc_id: r.spans for r in secrets.scan_secrets(docs).collect()}
    at = near.index(KEY)
    assert found[1] == f"identifier:0:19,random:{at}:{at + 40},endpoint:{at + 44}:{len(near)}"
    assert found[2] == found[3] == found[4] == ""


def slow_linking(text):
    """All spans by comparing every weak candidate with every other part."""
    parts = []
    for i, (kind, (pattern, shortest, role)) in enumerate(secrets.KINDS.items()):
        parts += [(m.start(), i, m.end(), role) for m in re.finditer(pattern, text, re.A) if len(m[1]) >= shortest]
    enclosed = lambda p: p[3] == "secret" and any(q[3] != "secret" and q[0] <= p[0] and p[2] <= q[2] for q in parts)
    parts_outside = [p for p in parts if not enclosed(p)]
    completes = lambda p, q: (
        q[3] in secrets.COMPLETED_BY[p[3]] and abs(p[0] - q[0]) <= secrets.SCOPE and (q[2] <= p[0] or q[0] >= p[2])
    )
    weak = [p for p in parts_outside if p[1] >= len(secrets.STRONG) and any(completes(p, q) for q in parts_outside)]
    found = [p for p in parts if p[1] < len(secrets.STRONG)] + weak
    return ",".join(f"{secrets.ORDER[k]}:{a}:{b}" for a, k, b, _ in sorted(found))


def test_linking_matches_a_comparison_of_all_parts(spark):
    rng = random.Random(7)
    pieces = PIECES + [f"client_id = acme{i} " for i in range(3)] + [KEY + " ", " https://example.com/a ", f" https://example.com/{KEY}", "user_name = ", "word " * 20, "secret = client_id=abcdefgh"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 25))) for _ in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in secrets.scan_secrets(docs).collect()}
    for i, text in enumerate(texts):
        assert found[i] == slow_linking(text), text
    assert len([1 for spans in found.values() if "endpoint" in spans]) > 50


def test_ordinary_links_and_names_are_no_credentials(spark):
    hexa = "0123456789abcdef" * 2
    article = "https://example.com/Blog/2024/LongArticleName/Comments"
    texts = [article, f"see {article} and {article}2 or https://example.com/b", f"user_name = {hexa} on", f"https://example.com/{hexa} https://example.com/{hexa}/a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in secrets.scan_secrets(docs).collect()}
    assert found[0] == found[1] == "" and found[2] == "hex:12:44"
    assert re.fullmatch(r"hex:\d+:\d+,hex:\d+:\d+", found[3])


def test_empty_table(spark):
    assert secrets.scan_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_redaction(spark):
    hexa = "0123456789abcdef" * 2
    rows = [(1, f'é token = "{hexa}" end', 9), (2, "clean", 5), (3, None, None), (2, "clean", 5), (None, hexa, 32)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    out = secrets.redact_secrets(docs)
    assert out.schema.names == docs.schema.names
    texts = sorted((str(r.doc_id), r.text, r.n_chars) for r in out.collect() if r.text)
    assert texts == [("1", 'é [SECRET]" end', 15), ("2", "clean", 5), ("2", "clean", 5), ("None", "[SECRET]", 8)]
    assert secrets.redact_secrets(docs.limit(0)).count() == 0
