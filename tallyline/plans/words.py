"""Jobs over plain text: tokens and word counts.

Text comes either from a folder of UTF-8 files or from the table
``text_lines`` (``file``, ``line_no``, ``line``).  Tokens are maximal runs of
characters other than space, tab, LF, CR and form feed; nothing is folded or
stripped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.operators.tokenize import tokenize_words, word_count
from tallyline.plans import read_table
from tallyline.shared import materialize
from tallyline.sources.text import key_value_lines, refuse_existing, scan_text_lines, write_ordered_lines

# Equivalent SQL (DuckDB dialect) over the table text_lines; the tests compare
# the jobs with it.
TOKENS_SQL = r"""
SELECT file, line_no, CAST(generate_subscripts(t, 1) AS BIGINT) AS pos, unnest(t) AS word
FROM (SELECT file, line_no, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM text_lines)
"""

WORD_COUNTS_SQL = r"""
SELECT word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word
"""

FILE_KEYWORDS_SQL = r"""
WITH w AS (
  SELECT file, word, count(*) AS n
  FROM (SELECT file, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines) GROUP BY ALL
), s AS (
  SELECT *, n * ln((SELECT count(DISTINCT file) FROM text_lines) / n_files) AS score
  FROM (SELECT *, count(*) OVER (PARTITION BY word) AS n_files FROM w)
), t AS (SELECT *, lag(score, 1, score) OVER (PARTITION BY file ORDER BY score DESC) AS higher FROM s),
ranks AS (SELECT *, sum(CAST(higher - score >= 1e-9 * higher AND higher > score AS INT)) OVER (PARTITION BY file ORDER BY score DESC) AS rank FROM t)
SELECT file, row_number() OVER (PARTITION BY file ORDER BY rank, encode(word)) AS pos, word, n, n_files, score
FROM ranks QUALIFY pos <= 10
"""

# Scores that differ by less than this share of the higher one are equal.
EQUAL_SCORES = 1e-9

TEXT_LINES_SQL = "SELECT line FROM text_lines"


def word_count_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """``word, n``: word counts over every file under ``input_dir``.

    Writes ``word<TAB>n`` lines, ordered by the word's bytes across part
    files, into the new folder ``output_dir``, and returns the counts.
    """
    refuse_existing(spark, output_dir)
    counts = word_count(scan_text_lines(spark, input_dir))
    table = materialize(key_value_lines(counts, "word", "n", order=["word", "n"]), "word-counts")
    write_ordered_lines(table, output_dir, ["word"])
    return table.select("word", "n")


def word_counts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, n``: word counts over every row of ``text_lines``."""
    return word_count(read_table(spark, tables_dir, "text_lines"))


def token_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file, line_no, pos, word``: one row per token occurrence in ``text_lines``."""
    lines = read_table(spark, tables_dir, "text_lines")
    return tokenize_words(lines, "line", keep=["file", "line_no"])


def file_keywords(spark: SparkSession, tables_dir: str, most: int = 10) -> DataFrame:
    """``file, pos, word, n, n_files, score``: the words that set each file most apart from the others.

    ``score`` is the word's count in the file times the log of how rare it is
    among files.  Scores closer than rounding errors are equal; equal scores
    follow the words' byte order.
    """
    lines = read_table(spark, tables_dir, "text_lines")
    files = lines.agg(F.count_distinct("file")).first()[0]
    # Well-compressed tables give a task very many lines; dealt out, each task counts fewer words.
    lines = lines.select("file", "line_no", "line").repartition("file", "line_no")
    words = tokenize_words(lines, "line", keep=["file"]).groupBy("file", "word").agg(F.count(F.lit(1)).alias("n"))
    words = materialize(words, "file-words")
    spread = materialize(words.groupBy("word").agg(F.count(F.lit(1)).alias("n_files")), "word-files")
    scored = words.join(spread, "word").withColumn("score", F.col("n") * F.log(F.lit(files) / F.col("n_files")))
    # Words share a rank as long as each score lies within rounding errors of the one above it.
    file = Window.partitionBy("file")
    falling = file.orderBy(F.desc("score"))
    higher = F.lag("score").over(falling)
    lower = F.coalesce(higher - F.col("score") > EQUAL_SCORES * higher, F.lit(False)).cast("int")
    ranked = scored.withColumn("lower", lower).withColumn("place", F.row_number().over(falling))
    ranked = ranked.withColumn("rank", F.max(F.when(F.col("lower") == 1, F.col("place")).otherwise(1)).over(falling))
    # A rank is the place of its first word; only ranks that begin early enough are sorted again.
    ranked = ranked.filter(F.col("rank") <= most)
    ranked = ranked.withColumn("pos", F.row_number().over(file.orderBy("rank", "word"))).filter(F.col("pos") <= most)
    return ranked.select("file", F.col("pos").cast("bigint"), "word", "n", "n_files", "score")
