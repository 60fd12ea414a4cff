"""Words that are spelling variants of more frequent words.

Two words are near if one inserted, deleted or replaced character makes them equal.
Near words are found through an index of grams of variable length:

- The gram dictionary counts, for grams of each length in ``GRAM_CHARS``, the words that
  hold them.  It is a table, as it grows with the words.
- At each position a word takes its shortest gram that at most ``MOST_WORDS`` words hold.
  Whether it does depends on the gram's own characters alone, so an edit elsewhere
  leaves the gram in place, and no list of the index is long.
- For each word the largest number of grams that one edit can affect is known.  Near
  words share all others, so merging the lists of that many and one of a word's rarest
  grams finds every near word that shares any.
- Edits that affect all grams of a word, as in short or very regular words, are
  found by the word's two sides around that place.  Such a list holds one word per letter.

Every pair found is verified.  Grams are kept as hashes; words with equal hashes only
cost a comparison.

Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased.
A NULL or empty text has no words; repeated rows count each time.  No word is too long.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.shared import materialize

MIN_CHARS = 5
MIN_COUNT = 3
GRAM_CHARS = (3, 5, 7)
MOST_WORDS = 16

# Distinct words that a task counts before it hands them on.
COUNTED = 200_000

_LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + bytes(range(0xC0, 0x100))
_TO_WORDS = bytes((c + 0x20 if c < 0x5B else c) if c in _LETTERS else 0x20 for c in range(256))

_BASE, _PRIME = 1_000_003, (1 << 61) - 1


def split_words(text: str) -> list[bytes]:
    """The lower-cased words of a text, in Latin-1."""
    # Characters beyond Latin-1 become question marks, which separate words.
    return text.encode("latin-1", "replace").translate(_TO_WORDS).split()


def count_words(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` for the words of ``docs`` (``text``) that are long and frequent enough."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def summed() -> pa.RecordBatch:
            words = [word.decode("latin-1") for word in counts if len(word) >= min_chars]
            numbers = [n for word, n in counts.items() if len(word) >= min_chars]
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(numbers, pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                counts.update(split_words(text.as_py() or ""))
            if len(counts) > COUNTED:
                yield summed()
        yield summed()

    counts = docs.select("text").mapInArrow(count, "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


class Hashed:
    """A word whose parts can be hashed in constant time each."""

    powers = [1]

    def __init__(self, word: str):
        self.size, self.sums = len(word), [0]
        for c in word:
            self.sums.append((self.sums[-1] * _BASE + ord(c)) % _PRIME)
        while len(self.powers) <= self.size:
            self.powers.append(self.powers[-1] * _BASE % _PRIME)

    def part(self, start: int, end: int) -> int:
        return (self.sums[end] - self.sums[start] * self.powers[end - start]) % _PRIME

    def around(self, start: int, end: int) -> int:
        """Hash of what is left of ``start`` and right of ``end``, with a gap between them."""
        return ((self.sums[start] * _BASE + 1) * _BASE + self.part(end, self.size) * 31) % _PRIME


def all_grams(word: str) -> list[int]:
    """Distinct grams of every length in the dictionary."""
    hashed = Hashed(word)
    return list({hashed.part(i, i + size) for size in GRAM_CHARS for i in range(len(word) - size + 1)})


def index_keys(word: str, counts: dict[int, int]) -> list[int]:
    """Keys under which every near word of ``word`` meets it at least once.

    ``counts`` has the number of words for each of its grams that other words hold too.
    """
    hashed, last = Hashed(word), len(word)
    places: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for start in range(last):
        for size in GRAM_CHARS:
            if start + size > last:
                break
            gram = hashed.part(start, start + size)
            if counts.get(gram, 1) <= MOST_WORDS:
                places[gram].append((start, start + size))
                break
    affected = Counter()
    for spans in places.values():
        affected.update({i for span in spans for i in range(*span)})
    rarest = sorted(places, key=lambda gram: (counts.get(gram, 1), gram))[: max(affected.values(), default=0) + 1]
    keys = [gram for gram in rarest if gram in counts]
    # Between these places lies what all grams have in common.
    first = max((start for spans in places.values() for start, _ in spans), default=-1)
    end = min((end for spans in places.values() for _, end in spans), default=last + 1)
    keys += [hashed.around(i, i + 1) for i in range(max(first, 0), min(end, last))]
    return keys + [hashed.around(i, i) for i in range(first + 1, end)]


def _exploded(function, columns: list[str]):
    """A ``mapInPandas`` function that pairs each row's word and count with every number ``function`` gives."""

    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [function(*row) for row in zip(*(batch[name] for name in columns))]
            rows = batch[["word", "n"]].loc[batch.index.repeat([len(keys) for keys in found])]
            yield rows.assign(key=pd.Series([key for keys in found for key in keys], dtype="int64").to_numpy())

    return explode


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: every pair of near words in ``words`` (``word, n``), both ways round."""
    schema = "word string, n bigint, key bigint"
    grams = words.mapInPandas(_exploded(all_grams, ["word"]), schema)
    dictionary = grams.groupBy("key").agg(F.count(F.lit(1)).alias("words")).filter("words > 1")
    shared = grams.join(dictionary, "key").groupBy("word").agg(F.collect_list("key").alias("grams"), F.collect_list("words").alias("words"))
    known = words.join(shared, "word", "left")

    def keys_of(word: str, grams: list[int] | None, counts: list[int] | None) -> list[int]:
        return index_keys(word, {} if grams is None else dict(zip(grams.tolist(), counts.tolist())))

    index = materialize(known.mapInPandas(_exploded(keys_of, ["word", "grams", "words"]), schema), "gram-index")
    other = index.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    met = index.join(other, "key").filter("word < near AND abs(length(word) - length(near)) <= 1")
    pairs = materialize(met.filter(F.levenshtein("word", "near", 1) == 1).drop("key").distinct(), "near-words")
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: the end of each chain of ``forms`` (``word, form``), which has no circles."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        # Every round doubles the steps that a row has followed.
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def group_variants(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for every frequent word of ``docs`` (``text``).

    ``form`` is the most frequent near word, if at least twice as frequent as the word;
    of equally frequent ones it is the first in code-point order.  ``root`` ends the chain of forms.
    """
    words = materialize(count_words(docs, min_chars, min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    near = near_words(words).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best)
    frequent = -F.col("best.n") >= 2 * F.col("n")
    near = near.select("word", "n_near", F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.n")).alias("form_n"))
    near = materialize(near, "forms")
    rows = words.join(near, "word", "left").join(follow_forms(near.filter("form IS NOT NULL")), "word", "left")
    return rows.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form", "form_n", F.coalesce("root", "word").alias("root"))
