"""Incremental report and word counts: batches, restart, failure."""

import os
import time

import pandas as pd
import pytest
from tallyline.operators.tokenize import word_count
from tallyline.sources.tables import stream_table
from tallyline.streaming.lateness import start_lateness_report
from tallyline.streaming.words import current_word_counts, start_word_count


def land(folder, index, lines):
    """Drop one Parquet file of lines into ``folder`` with a file time in landing order."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"landed-{index:04d}.parquet")
    pd.DataFrame({"line": pd.Series(lines, dtype=object)}).to_parquet(path)
    stamp = time.time() - 10_000 + index
    os.utime(path, (stamp, stamp))


def published_batches(changes):
    """Batch ids with a change set, over all epochs."""
    ids = []
    for epoch in os.listdir(changes):
        if epoch.startswith("epoch="):
            for name in os.listdir(os.path.join(changes, epoch, "changes")):
                if name.startswith("batch_id="):
                    ids.append((epoch, int(name.split("=")[1])))
    return ids


def stream(spark, folder):
    return spark.readStream.schema("line string").option("maxFilesPerTrigger", 1).parquet(folder)


def as_dict(rows):
    return {(r.key, r.is_total): r.mean for r in rows}


BATCHES = [
    ["a\t1", "b\t2.5", "a\t1"],
    ["a\t4", " a\t-1", "total\t3"],
    ["c\t.5", "b\t0.00", "a\t1"],
    ["b\t7\t90", "c\t0.5\tnote"],
]


def test_malformed_line_fails_the_stream(spark, workdir):
    landing = os.path.join(workdir, "landing")
    land(landing, 0, ["a\t1", "id\tlate"])  # a header line, made up for the test
    query = start_lateness_report(stream(spark, landing), os.path.join(workdir, "c"), os.path.join(workdir, "k"))
    with pytest.raises(Exception, match="malformed lateness line"):
        query.awaitTermination()


def test_word_counts_survive_restart(spark, workdir):
    texts = [["b a a", "  "], ["A a,\tb"], ["", "x\x0by a"], ["b"]]
    landing = os.path.join(workdir, "landing")
    changes, checkpoint = os.path.join(workdir, "changes"), os.path.join(workdir, "checkpoint")
    for i, lines in enumerate(texts[:3]):
        land(landing, i, lines)
    start_word_count(stream(spark, landing), changes, checkpoint, snapshot_every=1).awaitTermination()
    land(landing, 3, texts[3])
    start_word_count(stream(spark, landing), changes, checkpoint, snapshot_every=1).awaitTermination()
    got = {r.word: r.n for r in current_word_counts(spark, changes).collect()}
    every = spark.createDataFrame([(x,) for b in texts for x in b], "line string")
    assert got == {r.word: r.n for r in word_count(every).collect()}


def test_replayed_batches_do_not_double_count(spark, workdir):
    from tallyline.streaming.changes import current_values, prepare_changes_dir, publish_changes

    schema = "word string, n bigint"
    changes = os.path.join(workdir, "changes")
    prepare_changes_dir(spark, changes, schema)
    write = publish_changes(changes, schema, ["word"], ["n"], snapshot_every=2)
    batches = [[("a", 1), ("b", 2)], [("a", 3)], [("c", 1), ("b", 5)], [("a", 4)], [("d", 7)], [("b", 6)], [("e", 1)]]
    for batch_id, rows in enumerate(batches):
        df = spark.createDataFrame(rows, schema)
        write(df, batch_id)
        write(df, batch_id)  # the same batch again, as after a failure
    got = {r.word: r.n for r in current_values(spark, changes, schema, ["word"], ["n"]).collect()}
    assert got == {"a": 4, "b": 6, "c": 1, "d": 7, "e": 1}
    # The epoch that batch 2 started is emptied once two later ones exist.
    assert sorted(n for n in os.listdir(changes) if n.startswith("epoch=")) == ["epoch=0", "epoch=2", "epoch=4", "epoch=6"]
    assert not [n for n in os.listdir(os.path.join(changes, "epoch=2")) if n in ("snapshot", "changes")]
    assert spark.read.parquet(os.path.join(changes, "epoch=2")).count() == 0


def test_tables_that_are_one_file_may_not_change(spark, workdir):
    tables, changes, checkpoint = (os.path.join(workdir, name) for name in ("tables", "changes", "checkpoint"))
    os.makedirs(tables)
    table = os.path.join(tables, "text_lines.parquet")

    def run():
        start_word_count(stream_table(spark, tables, "text_lines", checkpoint), changes, checkpoint).awaitTermination()
        return {r.word: r.n for r in current_word_counts(spark, changes).collect()}

    pd.DataFrame({"line": ["a b", "a"]}).to_parquet(table)
    assert run() == run() == {"a": 2, "b": 1}
    pd.DataFrame({"line": ["a b", "a", "c"]}).to_parquet(table)
    with pytest.raises(ValueError, match="was replaced"):
        run()


def test_tables_that_are_folders_may_grow(spark, workdir):
    changes, checkpoint = os.path.join(workdir, "changes"), os.path.join(workdir, "checkpoint")
    for i, line in enumerate(["a b", "b"]):
        land(os.path.join(workdir, "text_lines.parquet"), i, [line])
        start_word_count(stream_table(spark, workdir, "text_lines", checkpoint), changes, checkpoint).awaitTermination()
    assert {r.word: r.n for r in current_word_counts(spark, changes).collect()} == {"a": 1, "b": 2}
