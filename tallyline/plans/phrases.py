"""Find phrases in text files through a stored index of their words.

The index is a table with one row per word occurrence: ``word``, the word after it in
the same line (``next``, NULL at the end), ``file``, ``line_no`` and ``pos``.  Because a row holds two
words, a search meets only places where two words of the phrase follow each other,
however frequent each is alone.  Rows are ordered by word, so Parquet's statistics
let a search for few words skip most of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.tokens import tokens

# Up to so many different words are looked up in the index by a filter.
FILTERED_WORDS = 200


def write_phrase_index(lines: DataFrame, index_dir: str) -> None:
    """Index ``lines`` (``file, line_no, line``) in the new table ``index_dir``."""
    words = lines.select("file", "line_no", tokens("line").alias("words"))
    found = words.select("file", "line_no", "words", F.posexplode("words").alias("at", "word"))
    rows = found.select(
        "word", F.try_element_at("words", F.col("at") + 2).alias("next"), "file", "line_no", (F.col("at") + 1).cast("bigint").alias("pos")
    )
    # The file is part of the order, so that a very frequent word spreads over several tasks.
    rows.repartitionByRange("word", "next", "file").sortWithinPartitions("word", "next", "file").write.parquet(index_dir)


def find_phrases(spark: SparkSession, index_dir: str, phrases: DataFrame) -> DataFrame:
    """``phrase, file, line_no, pos`` of every place where a phrase of ``phrases`` (``phrase``) occurs.

    ``pos`` counts the line's words from 1 to the first word of the phrase.  A phrase is one word or more
    between white space; what stands between the words in a file doesn't matter.  Overlapping
    places all count.  Equal phrases count once, and those without a word or NULL find nothing.
    """
    words = phrases.select(tokens("phrase").alias("words")).filter(F.size("words") > 0).distinct()
    steps = F.greatest(F.size("words") - 1, F.lit(1))
    asked = words.select(F.array_join("words", " ").alias("phrase"), steps.alias("steps"), F.posexplode(F.slice("words", F.lit(1), steps)).alias("step", "word"), "words")
    asked = asked.select("phrase", "steps", "step", "word", F.try_element_at("words", F.col("step") + 2).alias("then"))
    index = spark.read.parquet(index_dir)
    few = [row[0] for row in asked.select("word").distinct().limit(FILTERED_WORDS + 1).collect()]
    if len(few) <= FILTERED_WORDS:
        index = index.filter(F.col("word").isin(few))
    places = ["phrase", "steps", "file", "line_no", (F.col("pos") - F.col("step")).alias("pos")]
    longer = asked.filter("then IS NOT NULL").withColumnRenamed("then", "next").join(index, ["word", "next"]).select(places)
    single = asked.filter("then IS NULL").join(index, "word").select(places)
    met = longer.unionByName(single).groupBy("phrase", "steps", "file", "line_no", "pos").agg(F.count(F.lit(1)).alias("n"))
    return met.filter("n = steps").select("phrase", "file", "line_no", "pos")
