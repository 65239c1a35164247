"""Running this package's functions in the executors' Python processes."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_sent: set[str] = set()


def _send_package(spark: SparkSession) -> None:
    """Give the executors this package, once for each application; they need not have it installed."""
    application = spark.sparkContext.applicationId
    if application in _sent:
        return
    package = Path(__file__).parents[1]
    archive = os.path.join(tempfile.mkdtemp(prefix="roadlake-code-"), "roadlake-code.zip")
    with zipfile.ZipFile(archive, "w") as files:
        for path in sorted(package.rglob("*.py")):
            files.write(path, path.relative_to(package.parent))
    spark.sparkContext.addPyFile(archive)
    _sent.add(application)


def map_batches(df: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` for a function that uses this package."""
    _send_package(df.sparkSession)
    return df.mapInArrow(function, schema)
