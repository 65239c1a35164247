"""Writers of lake datasets: Parquet layers, single-file CSV exports, partitioned tables."""

from __future__ import annotations

import itertools
import os
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.sources.feeds import EXACT_CSV, scan_csv

LAYERS = ("raw", "processed", "curated")


def dataset_path(root: str, layer: str, dataset: str) -> str:
    """``<root>/<layer>/<dataset>``.  Datasets are siblings, never nested in each other."""
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
    return os.path.join(root, layer, dataset)


def export_csv(df: DataFrame, path: str, order_by: list[Column] | None = None, single_file: bool = True) -> None:
    """Write a CSV export with a header; NULL becomes an empty field, an empty text a quoted one.

    With ``single_file`` many tasks sort and write the rows as parts, which are
    then joined to one file.  On file systems where :func:`append_files` cannot
    do that, one task sorts and writes all rows.
    """
    options = {"header": "true", **EXACT_CSV}
    if single_file and can_append(df.sparkSession, path):
        # A file of the header alone, to which the rows are added.
        df.sparkSession.createDataFrame([], df.schema).coalesce(1).write.mode("overwrite").options(**options).csv(path)
        parts = os.path.join(path, f"_parts-{uuid.uuid4().hex}")
        (df.orderBy(*order_by) if order_by else df).write.options(**EXACT_CSV).csv(parts)
        append_files(df.sparkSession, path, parts)
        return
    out = df.repartition(1) if single_file else df
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    out.write.mode("overwrite").options(**options).csv(path)


def _filesystem(spark: SparkSession, path: str):
    """Hadoop's classes for files, and the file system of ``path``."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    return hadoop, hadoop.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def can_append(spark: SparkSession, path: str) -> bool:
    """Whether files at ``path`` can be joined without passing through one task."""
    return _filesystem(spark, path)[1].getUri().getScheme() in ("file", "hdfs")


def append_files(spark: SparkSession, path: str, parts: str) -> None:
    """Add the files that Spark wrote to the folder ``parts``, in their order, to the one in the folder ``path``.

    HDFS joins files without reading them.  In a folder that the tasks share as
    local files, each part is copied to its place by a task of its own.
    """
    hadoop, fs = _filesystem(spark, path)
    (first,) = fs.globStatus(hadoop.Path(path, "part-*"))
    found = [part for part in fs.globStatus(hadoop.Path(parts, "part-*")) if part.getLen()]
    found.sort(key=lambda part: part.getPath().getName())
    if fs.getUri().getScheme() == "hdfs":
        if found:
            sources = spark.sparkContext._gateway.new_array(hadoop.Path, len(found))
            for i, part in enumerate(found):
                sources[i] = part.getPath()
            fs.concat(first.getPath(), sources)
    else:
        starts = itertools.accumulate((part.getLen() for part in found), initial=first.getLen())
        places = [(part.getPath().toUri().getPath(), start) for part, start in zip(found, starts, strict=False)]
        joined = first.getPath().toUri().getPath()

        def copy(place: tuple[str, int]) -> None:
            with open(place[0], "rb") as source, open(joined, "r+b") as target:
                target.seek(place[1])
                shutil.copyfileobj(source, target, 1 << 20)

        # The checksum is that of the header alone.
        fs.delete(hadoop.Path(path, f".{first.getPath().getName()}.crc"), False)
        spark.sparkContext.parallelize(places, max(len(places), 1)).foreach(copy)
    # Made for this export alone.
    fs.delete(hadoop.Path(parts), True)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export written by :func:`export_csv` back with its declared types and exact texts."""
    return scan_csv(spark, path, schema)


OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def files_side_by_side(spark: SparkSession, count: int = 24) -> Iterator[None]:
    """Let a task that writes folders by column values keep up to ``count`` files open.

    Otherwise it first sorts all its rows by those values, in memory that grows
    with them.  A task that meets more values sorts only the rows left.
    """
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, str(count))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before)


def writers_per_partition(spark: SparkSession, expected_partitions: int = 12) -> int:
    """Tasks per partition value: the session's shuffle partitions spread over the expected values."""
    total = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, total // max(1, expected_partitions))


def partitioned_writer(df: DataFrame, by: list[str], writers: int | None = None):
    """A writer that lays ``df`` out in folders by ``by``, each value written by ``writers`` tasks.

    Rows are spread over the writers of their partition value by a row hash,
    so one large month (or a hot station inside it) never lands on a single
    task, and each task writes files of one partition value only.
    """
    n = writers or writers_per_partition(df.sparkSession)
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(n))
    return df.repartition(*[F.col(c) for c in by], spread).write.partitionBy(*by)


def write_partitioned(
    df: DataFrame,
    path: str,
    by: list[str],
    replace_touched_only: bool = True,
    writers: int | None = None,
) -> None:
    """Write Parquet partitioned by ``by``.

    With ``replace_touched_only`` only the partitions present in ``df`` are
    replaced (dynamic partition overwrite); the others stay untouched.
    """
    mode = "dynamic" if replace_touched_only else "static"
    with files_side_by_side(df.sparkSession):
        partitioned_writer(df, by, writers).mode("overwrite").option("partitionOverwriteMode", mode).parquet(path)
