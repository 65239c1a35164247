"""Intermediate results that outlive lost executors."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share, as set in ``spark.checkpoint.dir``.

    Only where no such folder is configured (a single-machine session) a new
    temporary folder takes its place.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        folder = tempfile.mkdtemp(prefix="roadlake-checkpoints-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, with its lineage cut."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return os.path.join(shared_folder(spark), "roadlake-llm", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as a table in the shared folder.

    Unlike a checkpoint it is planned with its true size.  A checkpoint keeps
    the estimate, which each join multiplies, so that loops over joins end in
    numbers too long to compute with.
    """
    path = new_folder(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
