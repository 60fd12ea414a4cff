import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyline.llm import token_files
from tallyline.shared import fresh_path
from tests.llm.test_byte_bpe import PIECES
from tests.plans import plan_text


def test_stretches_encode_like_whole_texts():
    encoder = token_files.TextEncoder(token_files.read_tokenizer())
    rng = random.Random(1)
    for _ in range(1500):
        text = "".join(rng.choices([p for p in PIECES if "<|" not in p], k=rng.randint(0, 40)))
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected, repr(text)


def test_single_words_are_encoded_without_splitting():
    encoder = token_files.TextEncoder(token_files.read_tokenizer())
    whole = encoder.tokenizer

    class Words:
        def encode(self, text, **_):
            raise AssertionError(f"went through the splitter: {text!r}")

    encoder.tokenizer = Words()
    text = "Plain words naïve Ærø straße łódź ǅ ʯ ſ"
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_added_tokens_inside_words_are_found():
    tokenizer = Tokenizer.from_str(token_files.read_tokenizer())
    tokenizer.add_tokens(["zq"])
    encoder = token_files.TextEncoder(tokenizer.to_str())
    text = "one azqb two"
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_dictionary_sample_is_bounded_without_ids(spark, monkeypatch):
    encoded = []

    class Recorder:
        def encode(self, text):
            encoded.append(text)
            return text.encode()

    monkeypatch.setattr(token_files, "_encoder", lambda tokenizer_file: Recorder())
    docs = spark.range(5000).selectExpr("CAST(NULL AS bigint) AS doc_id", "concat('text ', id) AS text")
    token_files.train_dictionary(docs, "")
    assert 500 < len(encoded) <= 2 * token_files.SAMPLE_DOCUMENTS


@pytest.mark.parametrize("n", [0, 1, 700])
def test_round_trip(spark, n):
    rng = random.Random(n)
    texts = [None if i % 50 == 7 else " ".join(rng.choices(["alpha", "beta", "漢字", "x\n"], k=rng.randint(0, 60))) for i in range(n)]
    rows = [(i * 3 - 50, t, "extra") for i, t in enumerate(texts)]
    if n > 1:
        rows += [(None, "no id", "extra"), rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string").repartition(3)
    folder = fresh_path(spark, "test-tokens")
    token_files.write_tokens(docs, folder, token_files.read_tokenizer())
    encoder = token_files.TextEncoder(token_files.read_tokenizer())
    found = sorted(token_files.read_tokens(spark, folder).collect(), key=lambda r: r.start)
    start = 0
    for got, (doc_id, text, _) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        ids = np.frombuffer(got.ids, "<u4").tolist()
        assert (got.doc_id, got.start) == (doc_id, start)
        assert ids == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        start += len(ids)
    if n > 1:
        one = token_files.read_tokens(spark, folder, only=[-47]).collect()
        assert [r.doc_id for r in one] == [-47] and bytes(one[0].ids) == bytes(found[2].ids)
        many = token_files.read_tokens(spark, folder, only=list(range(-50, 1000))).collect()
        assert len(many) == sum(r.doc_id is not None and -50 <= r.doc_id < 1000 for r in found)
        assert token_files.read_tokens(spark, folder, only=[]).count() == 0


def test_other_blocks_are_skipped(spark, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_BYTES", 200)
    monkeypatch.setattr(token_files, "ROW_GROUP_BYTES", 1000)
    folder = fresh_path(spark, "test-tokens")
    docs = spark.range(2000).selectExpr("id AS doc_id", "concat('text ', id * id) AS text").coalesce(1)
    token_files.write_tokens(docs, folder, token_files.read_tokenizer())
    one = token_files.read_tokens(spark, folder, only=[1234])
    plan = plan_text(one)
    assert "LessThanOrEqual(first_id,1234)" in plan and "GreaterThanOrEqual(last_id,1234)" in plan
    assert [r.doc_id for r in one.collect()] == [1234]
    blocks = spark.read.parquet(f"{folder}/blocks")
    assert blocks.count() > 20 and blocks.filter("first_id <= 1234 AND last_id >= 1234").count() == 1
