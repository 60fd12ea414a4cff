"""Tables as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.sources.text import MAX_FILE_AGE


def _refuse_changed_file(spark: SparkSession, path: str, checkpoint_dir: str) -> None:
    """Raise an error if the file differs from the one that the stream began with."""
    file = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
    kept = f"{checkpoint_dir.rstrip('/')}-source"
    spark.createDataFrame([], file.schema).write.mode("append").parquet(kept)
    known = spark.read.parquet(kept).first()
    if known is None:
        file.write.mode("append").parquet(kept)
    elif known != file.first():
        raise ValueError(f"{path} was replaced after the stream began; a stream only sees new files, so store the table as a folder")


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, checkpoint_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """The table ``<name>.parquet`` as a stream, oldest file first.

    The table is a folder of Parquet files, which may grow, or a single file, which
    may not: a stream knows files by their paths and would miss rows added to one.
    ``checkpoint_dir`` is the stream's own; the file's size and time are kept beside it, and
    a restart on a changed file is an error.
    """
    path = f"{tables_dir}/{name}.parquet"
    table = spark.read.parquet(path)
    reader = spark.readStream.schema(table.schema).option("maxFileAge", MAX_FILE_AGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if any(file.endswith(f"/{name}.parquet") for file in table.inputFiles()):
        _refuse_changed_file(spark, path, checkpoint_dir)
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)
