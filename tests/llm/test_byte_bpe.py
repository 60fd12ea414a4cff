import hashlib
import random

import numpy as np
import pytest

from tallyline.llm import byte_bpe

PIECES = [
    " ", "  ", "\n", "\n\n", "\t", "'s", "'re", "'", "'r", "e", "ll", "word", "Word", "été", "ß", "漢字", "😀", "́", "\xa0", "　",
    "\x1c", "12", "3", "!!", ".", ",", "\x85", "\r\n", "ﬁ", "aaaa", "\x00", "€", " a", "<|endoftext|>",
]


@pytest.fixture(scope="module")
def coder():
    return byte_bpe.TreeCoder(byte_bpe.read_ranks(), leaf_chars=3)


def check(coder, text):
    ids = coder.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == coder.encoding.encode_ordinary(text), repr(text)
    assert coder.decode(ids) == text.encode()


def test_tree_equals_whole_text(coder):
    rng = random.Random(1)
    for _ in range(4000):
        check(coder, "".join(rng.choices(PIECES, k=rng.randint(0, 40))))


def test_long_texts(coder):
    rng = random.Random(2)
    check(coder, "".join(rng.choices("abcdef", k=20_000)))
    check(coder, " " * 5000 + "x" + "\n" * 5000)
    check(coder, " ".join("".join(rng.choices("abcdeé", k=6)) for _ in range(20_000)))


def test_documents(spark):
    rows = [(1, "Hello there's 漢字\n", 7), (1, "Hello there's 漢字\n", 7), (2, None, 7), (None, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids long")
    out = byte_bpe.encode_documents(docs, byte_bpe.read_ranks())
    empty = hashlib.sha256(b"").hexdigest()
    found = {r.doc_id: r for r in out.collect()}
    assert found[2].n_tokens == found[None].n_tokens == 0 and found[2].ids_sha256 == found[None].decoded_sha256 == empty
    assert found[1].decoded_sha256 == hashlib.sha256(rows[0][1].encode()).hexdigest()
    assert found[1].ids_sha256 == hashlib.sha256(found[1].ids).hexdigest() and len(found[1].ids) == 4 * found[1].n_tokens
    texts = out.select(byte_bpe.decoded(out["ids"], byte_bpe.read_ranks()).cast("string").alias("text")).collect()
    assert [r.text for r in texts] == [t or "" for _, t, _ in rows]
    assert out.count() == 4 and byte_bpe.encode_documents(docs.limit(0), byte_bpe.read_ranks()).count() == 0
