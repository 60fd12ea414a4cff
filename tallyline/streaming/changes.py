"""Per-batch changes of a streaming aggregate, filed by snapshot epoch.

Layout under the changes folder:

- ``epoch=<e>/changes/batch_id=<n>``: the keys whose running values changed in
  micro-batch ``n``, with their new values.  ``e`` is the latest snapshot
  taken before batch ``n`` (0 before the first one).
- ``epoch=<n>/snapshot``: every key's values as of batch ``n``, written every
  ``snapshot_every`` batches; it starts epoch ``n``.
- ``epochs/<n>``: a one-row marker written after snapshot ``n`` is complete.

A reader finds the latest epoch from the markers' names and reads only that
epoch: its snapshot and the change sets after it.  A batch that is replayed
after a failure rewrites exactly the paths it wrote before.

A running query keeps its last two epochs and empties those it wrote before
them, so storage hardly grows however long it runs.  A reader must finish before
the second snapshot after it started.  Epochs of earlier runs are left alone: each
restart leaves at most three behind, which may be deleted by hand.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# The latest epoch, and the one that a replay of its first batch goes back to.
KEPT_EPOCHS = 2


def _epoch_dir(root: str, epoch: int) -> str:
    return f"{root}/epoch={epoch}"


def latest_epoch(spark: SparkSession, root: str, before: int | None = None) -> int:
    """The latest completed snapshot (strictly before batch ``before`` when given), 0 when none."""
    marks = spark.read.schema("epoch bigint").option("recursiveFileLookup", "true").parquet(f"{root}/epochs")
    epochs = {int(path.split("/")[-2]) for path in marks.inputFiles()}
    return max((epoch for epoch in epochs if before is None or epoch < before), default=0)


def _latest(rows: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, the values of the row with the highest ``batch_id``."""
    newest = F.max_by(F.struct(*values), "batch_id").alias("_v")
    return rows.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def _epoch_values(
    spark: SparkSession,
    root: str,
    epoch: int,
    schema: str,
    keys: Sequence[str],
    values: Sequence[str],
    upto: int | None = None,
) -> DataFrame:
    """Every key's latest values from one epoch: its snapshot and later change sets."""
    changes = spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{_epoch_dir(root, epoch)}/changes")
    if upto is not None:
        changes = changes.filter(F.col("batch_id") <= upto)
    rows = changes
    if epoch > 0:
        snapshot = spark.read.schema(schema).parquet(f"{_epoch_dir(root, epoch)}/snapshot")
        rows = snapshot.withColumn("batch_id", F.lit(epoch).cast("bigint")).unionByName(changes)
    return _latest(rows, keys, values)


def current_values(
    spark: SparkSession, changes_dir: str, schema: str, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Every key's latest published values."""
    epoch = latest_epoch(spark, changes_dir)
    return _epoch_values(spark, changes_dir, epoch, schema, keys, values)


def publish_changes(
    changes_dir: str, schema: str, keys: Sequence[str], values: Sequence[str], snapshot_every: int
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch's changes, and a snapshot every ``snapshot_every`` batches."""

    # Batches of one query run arrive in order, so the epoch is read from the
    # markers once per run and then followed as snapshots are written.
    known: dict[str, int] = {}
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if "epoch" not in known or known["epoch"] >= batch_id:
            known["epoch"] = latest_epoch(spark, changes_dir, before=batch_id)
        epoch = known["epoch"]
        batch.write.mode("overwrite").parquet(f"{_epoch_dir(changes_dir, epoch)}/changes/batch_id={batch_id}")
        if not (snapshot_every and batch_id > 0 and batch_id % snapshot_every == 0):
            return
        snapshot = _epoch_values(spark, changes_dir, epoch, schema, keys, values, upto=batch_id)
        started = _epoch_dir(changes_dir, batch_id)
        snapshot.write.mode("overwrite").parquet(f"{started}/snapshot")
        # The new epoch has no change sets yet; an empty one keeps it readable.
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{started}/changes/batch_id={batch_id}")
        marker = spark.createDataFrame([(batch_id,)], "epoch bigint")
        marker.write.mode("overwrite").parquet(f"{changes_dir}/epochs/{batch_id}")
        known["epoch"] = batch_id
        if batch_id not in written:
            written.append(batch_id)
        while len(written) > KEPT_EPOCHS:
            # Overwriting works on every file system that Spark writes to.
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(_epoch_dir(changes_dir, written.pop(0)))

    return write


def prepare_changes_dir(spark: SparkSession, changes_dir: str, schema: str) -> None:
    """Make the folder readable before the first batch: an empty epoch 0 and its marker."""
    spark.createDataFrame([], "epoch bigint").write.mode("append").parquet(f"{changes_dir}/epochs/0")
    spark.createDataFrame([], schema).write.mode("append").parquet(f"{_epoch_dir(changes_dir, 0)}/changes/batch_id=-1")


def start_update_query(
    aggregate: DataFrame,
    changes_dir: str,
    checkpoint_dir: str,
    schema: str,
    keys: Sequence[str],
    values: Sequence[str],
    trigger: dict | None = None,
    snapshot_every: int = 50,
) -> StreamingQuery:
    """Run a streaming aggregate in update mode, publishing changed keys per batch.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; the default
    processes everything available now, in as many batches as the source's
    limits ask for, and then stops.
    """
    prepare_changes_dir(aggregate.sparkSession, changes_dir, schema)
    writer = (
        aggregate.writeStream.outputMode("update")
        .foreachBatch(publish_changes(changes_dir, schema, keys, values, snapshot_every))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start()
