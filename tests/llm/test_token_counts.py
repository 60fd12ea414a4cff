import math
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from tallyline.llm import token_counts


TEXTS = ["the then theatre thenthen", None, "", "the\tthe \U00013000 tea", "the then theatre thenthen", "quite " * 300 + "x" * 3000]


@pytest.fixture(scope="module")
def vocabulary():
    return token_counts.read_vocabulary()


@pytest.fixture(scope="module")
def scores(spark, vocabulary):
    docs = spark.createDataFrame([(t, 1) for t in TEXTS], "text string, piece int").repartition(3)
    return token_counts.score_pieces(docs, vocabulary)


def test_scores_are_shares_of_the_pieces_in_all_texts(scores, vocabulary):
    model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    found = Counter(piece for text in TEXTS for word in (text or "").split() for piece in model.encode(word, out_type=str))
    ordinary = {piece: found[piece] + 1 for piece, _ in scores}
    assert len(ordinary) == len(scores) > 30_000 and found["▁the"] >= 6
    for piece, score in scores:
        assert math.isclose(math.exp(score), ordinary[piece] / sum(ordinary.values())), piece


def test_words_are_divided_in_parts(scores, vocabulary, monkeypatch, spark):
    monkeypatch.setattr(token_counts, "GATHERED", 1)
    docs = spark.createDataFrame([(t,) for t in TEXTS], "text string").coalesce(1)
    assert token_counts.score_pieces(docs, vocabulary) == scores


def test_counts_equal_a_unigram_tokenizer(scores):
    oracle = Tokenizer(models.Unigram([("<unk>", -99.0), *scores], unk_id=0, byte_fallback=False))
    counter = token_counts.TrieCounter(scores)
    rng = random.Random(1)
    syllables = ["th", "er", "tion", "é", "ing", "qu", "xx", "ZZ", "12", ".", "ñ", "ä"]
    words = list({"▁" + "".join(rng.choices(syllables, k=rng.randint(1, 9))) for _ in range(3000)})
    assert counter.count_words(words) == {w: len(oracle.encode(w).ids) for w in words}


def test_texts(spark, scores):
    counter = token_counts.TrieCounter(scores)
    text = "the then theatre \U00013000 the " + "long" * 5000
    parts = [counter.count_words(["▁" + w])["▁" + w] for w in text.split()]
    assert counter.count(text) == counter.count(text) == sum(parts)
    assert parts[3] == 1 + len("\U00013000".encode())
    docs = spark.createDataFrame([(1, text), (2, None), (2, ""), (None, text)], "doc_id long, text string")
    counts = docs.select("doc_id", token_counts.token_count(F.col("text"), scores).alias("n")).collect()
    assert [r.n for r in counts] == [sum(parts), 0, 0, sum(parts)]


def test_empty_table(spark, vocabulary):
    docs = spark.createDataFrame([], "text string")
    scores = token_counts.score_pieces(docs, vocabulary)
    assert len({score for _, score in scores}) == 1
    assert docs.select(token_counts.token_count(F.col("text"), scores)).count() == 0
