"""Token rows and word counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.tokens import tokens


def tokenize_words(df: DataFrame, text: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """``[keep..., pos, word]``: one row per token occurrence of ``text``.

    ``pos`` is the 1-based position of the token within its row, counted left
    to right; empty and white-space-only rows give no rows.  NULL text gives
    no tokens.
    """
    return df.select(*keep, F.posexplode(tokens(text)).alias("pos0", "word")).select(
        *keep, (F.col("pos0") + 1).cast("bigint").alias("pos"), "word"
    )


def word_count(df: DataFrame, text: str = "line") -> DataFrame:
    """``word, n``: occurrences of each distinct token over all rows of ``text``.

    Repeated lines count each time.  The count is combined map-side before
    the shuffle, so very frequent words cost one partial row per map task.
    """
    words = df.select(F.explode(tokens(text)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
