"""Token counts under a unigram model, without encoding every text in full.

A word's tokens are its most probable division into vocabulary pieces.  Distinct new
words are visited in sorted order, which walks their trie depth first: the forward
scores of a prefix are computed once and serve all words that begin with it.  The
count at each word's end is remembered, and a text's count is the sum over its words.

Words are cut at white space and begin with the vocabulary's word mark.  A piece's
probability is its share of all pieces in the corpus, as the vocabulary file's own
segmentation divides its words; every piece counts once more than found, so none is
impossible.  A character without a piece counts as its UTF-8 bytes.  NULL and empty texts
have no tokens.  Repeated rows are counted each on their own, and a text may have any length.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

VOCABULARY_FILE = "piece_bpe_32k.model"
WORD_MARK = "▁"
REMEMBERED = 400_000
REMEMBERED_CHARS = 40
# Distinct words that a task gathers before it divides them into pieces.
GATHERED = 200_000
# Log probability that an unknown character falls below the rarest piece.
UNKNOWN_PENALTY = 10.0


Scores = tuple[tuple[str, float], ...]


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY_FILE) -> bytes:
    """Content of a vocabulary file, by default from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def count_pieces(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``piece, n``: how often each piece id occurs in the words of ``docs`` (``text``).

    A task hands on one number per piece, so no words are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        totals, words = np.zeros(model.get_piece_size(), "int64"), Counter()

        def divide_words() -> None:
            pieces = model.encode(list(words), num_threads=1)
            times = np.repeat(np.fromiter(words.values(), "int64"), np.fromiter(map(len, pieces), "int64"))
            np.add.at(totals, np.fromiter(chain.from_iterable(pieces), "int64"), times)
            words.clear()

        for batch in batches:
            for text in batch.column("text"):
                words.update((text.as_py() or "").split())
                if len(words) > GATHERED:
                    divide_words()
        divide_words()
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(totals[found])], ["piece", "n"])

    return docs.select("text").mapInArrow(count, "piece int, n bigint").groupBy("piece").agg(F.sum("n").alias("n"))


def score_pieces(docs: DataFrame, vocabulary: bytes) -> Scores:
    """Log probabilities of the vocabulary's ordinary pieces in all of ``docs`` (``text``)."""
    model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    counts = {i: 1 for i in range(model.get_piece_size()) if not special(i)}
    # At most one row per piece of the vocabulary.
    for piece, n in count_pieces(docs, vocabulary).collect():
        if piece in counts:
            counts[piece] += n
    total = math.log(sum(counts.values()))
    return tuple((model.id_to_piece(i), math.log(n) - total) for i, n in counts.items())


class TrieCounter:
    """Counts tokens, remembering the count of every short word it has seen."""

    def __init__(self, scores: Scores):
        # Ends of pieces that are no pieces themselves: a longer piece may end this way.
        self.scores = {piece[i:]: -math.inf for piece, _ in scores for i in range(1, len(piece))} | dict(scores)
        self.unknown = min(score for _, score in scores) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def count_words(self, words: list[str]) -> dict[str, int]:
        """Tokens of each word; the words' shared prefixes are scored once."""
        counts, scores = {}, self.scores
        previous, best, tokens = "", [0.0], [0]
        for word in sorted(words):
            shared = 0
            for a, b in zip(previous, word):
                if a != b:
                    break
                shared += 1
            del best[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                score, number = -math.inf, 0
                for start in range(end - 1, -1, -1):
                    piece = scores.get(word[start:end])
                    if piece is None:
                        break
                    if best[start] + piece >= score:
                        score, number = best[start] + piece, tokens[start] + 1
                if scores.get(word[end - 1], -math.inf) == -math.inf and best[end - 1] + self.unknown > score:
                    score, number = best[end - 1] + self.unknown, tokens[end - 1] + len(word[end - 1].encode())
                best.append(score)
                tokens.append(number)
            counts[word] = tokens[-1]
            previous = word
        return counts

    def count(self, text: str) -> int:
        words, known = text.split(), self.known
        new = {w for w in words if w not in known}
        if not new:
            return sum(map(known.__getitem__, words))
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = set(words)
        found = self.count_words([WORD_MARK + w for w in new])
        counts = {w: found[WORD_MARK + w] for w in new}
        total = sum(counts[w] if w in counts else known[w] for w in words)
        known.update((w, n) for w, n in counts.items() if len(w) <= REMEMBERED_CHARS)
        return total


@lru_cache(maxsize=2)
def _counter(scores: Scores) -> TrieCounter:
    return TrieCounter(scores)


def token_count(text: Column, scores: Scores) -> Column:
    """Number of tokens of a text column."""

    @F.pandas_udf(LongType())
    def count(texts: pd.Series) -> pd.Series:
        counter = _counter(scores)
        return pd.Series([counter.count(t or "") for t in texts], dtype="int64")

    return count(text)


def count_document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """``doc_id, n_tokens`` for every row of ``documents``, scored by the pieces' shares in all of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return docs.select("doc_id", token_count(F.col("text"), score_pieces(docs, read_vocabulary())).alias("n_tokens"))
