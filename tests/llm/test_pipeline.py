"""All stages together.  The credentials in these texts are made up for the test."""

import os
import random
from collections import Counter

import pytest

from tallyline.llm.byte_bpe import TreeCoder, read_ranks

corpus_pipeline = pytest.importorskip("corpus_pipeline")

LINK = "https://example.com/Blog/2024/LongArticleName/Comments"
HEX = "0123456789abcdef" * 2


def test_pipeline_on_a_small_table(spark, workdir):
    rng = random.Random(1)
    text = lambda: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(40)) + "."
    rows = [(i, f"{text()} See {LINK} or {LINK}/{i}. {text()}", "en", "a") for i in range(20)]
    rows += [(100 + i, f"{text()} token = {HEX} {text()}", "en", "b") for i in range(20)]
    rows += [(200 + i, rows[0][1], "de", "c") for i in range(5)]  # copies
    rows += [(300, None, None, None), (301, "", "en", "a"), (302, "too short", "en", "a"), (303, "again and again " * 30, "en", None)]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(os.path.join(workdir, "documents.parquet"))
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    labels.write.parquet(os.path.join(workdir, "labels.parquet"))

    stages = dict(corpus_pipeline.STAGES)
    assert 4 <= len(corpus_pipeline.STAGES) == len(stages) <= 5
    coder = TreeCoder(read_ranks())
    found = Counter((r.doc_id, coder.decode(bytes(r.ids)).decode()) for r in corpus_pipeline.run(spark, workdir).collect())
    texts = {doc_id: text for doc_id, text in found}
    assert len(texts) == len(found) and set(texts) <= set(range(20)) | set(range(100, 120))
    for doc_id, got in texts.items():
        assert got == rows[doc_id][1] if doc_id < 20 else "[SECRET]" in got and HEX not in got


def test_pipeline_on_empty_tables(spark, workdir):
    for name, schema in (("documents", "doc_id long, text string, lang string, source string, n_chars long"), ("labels", "doc_id long, quality int")):
        spark.createDataFrame([], schema).write.parquet(os.path.join(workdir, f"{name}.parquet"))
    assert corpus_pipeline.run(spark, workdir).count() == 0
