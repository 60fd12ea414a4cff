"""The cluster's shared folder: where jobs cut lineage and keep their own outputs.

Jobs that must validate a whole result before writing it (so that a failing
job leaves no output folder) first write the result as a Parquet table under
the folder the session names in ``spark.checkpoint.dir``, which every executor
can reach and which survives the loss of an executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, without a trailing slash."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return folder.rstrip("/")


def fresh_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the shared folder."""
    return f"{shared_dir(spark)}/tallyline/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str = "table") -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Everything downstream reads the written table, so the plan above it runs
    exactly once, any error in it surfaces here, and a lost executor does not
    force a recomputation from the job's input.
    """
    spark = df.sparkSession
    path = fresh_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
