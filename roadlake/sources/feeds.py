"""Readers that land the raw feeds with their declared schemas.

Landed feeds are folders of page files (Parquet or CSV).  A page that cannot
be read fails the read instead of leaving a partial feed, and every feed is
bound to its declared schema by column name.
"""

from __future__ import annotations

import os
import urllib.parse
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake import schemas

STRICT_READ = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}

# Texts keep their white space, and quotes inside them are doubled.
EXACT_CSV = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}


def bind_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, in declared order, cast to declared types.

    Absent columns become typed NULLs; extra columns are dropped.  Text values
    that do not parse as the declared type become NULL.
    """
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        name = present.get(field.name.lower())
        if name is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[name].dataType == field.dataType:
            cols.append(F.col(f"`{name}`").alias(field.name))
        else:
            cols.append(F.col(f"`{name}`").try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def batch_limit(pages_per_batch: int | None) -> dict[str, int]:
    """Stream reader options for at most so many page files in a batch; None takes all that have landed."""
    return {} if pages_per_batch is None else {"maxFilesPerTrigger": pages_per_batch}


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet file or folder; with a schema, bind its columns by name."""
    reader = spark.read.options(**STRICT_READ)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def pages_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The CSV files at ``path``, those with the same header line together."""
    lines = spark.read.options(**STRICT_READ).text(path).select(
        "value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("line")
    )
    headers = lines.where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "line").alias("header"))
    layouts = headers.groupBy("header").agg(F.collect_list("file_path").alias("files")).collect()
    return [[urllib.parse.unquote(file) for file in row["files"]] for row in layouts]


def has_broken_records(spark: SparkSession, path: str) -> bool:
    """Whether the CSV files at ``path`` may hold records of several lines, or blank lines.

    A record's first line has an odd number of quotes when a text goes on in the next one.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    # A carriage return belongs to a line end, or else to a text.
    inside = F.instr("value", "\r").between(1, F.length("value") - 1)
    broken = (quotes % 2 == 1) | inside | (F.btrim("value", F.lit(" \t\r")) == "")
    return bool(spark.read.options(**STRICT_READ).text(path, lineSep="\n").agg(F.bool_or(broken)).first()[0])


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV pages with a header.

    Without a schema the types are inferred.  With one, every field is read as
    exact text and cast by the header name of its own page, as pages may order
    their columns differently.  A field without quotes is NULL when empty.
    Many tasks share the reading of a large page, unless texts in it have line
    ends.
    """
    reader = spark.read.options(**STRICT_READ).options(header="true", mode="FAILFAST")
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    # A NULL marker that no text equals, so that only fields without quotes are NULL.
    reader = reader.options(**EXACT_CSV).options(multiLine=has_broken_records(spark, path), nullValue="\x00")
    layouts = pages_by_header(spark, path)
    return union_pages([reader.csv(files) for files in layouts if len(layouts) > 1] or [reader.csv(path)], schema)


def read_feed(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read landed feed pages in ``fmt`` and bind them to ``schema`` by name."""
    if fmt == "parquet":
        return scan_parquet(spark, path, schema)
    if fmt == "csv":
        return scan_csv(spark, path, schema)
    raise ValueError(f"unsupported feed format: {fmt}")


def union_pages(frames: list[DataFrame], schema: T.StructType | None = None) -> DataFrame:
    """UNION ALL of page batches aligned by column name; a column missing from a page is NULL.

    With a schema every page is bound to it first, so pages landed with
    different layouts or types still line up.
    """
    if not frames:
        raise ValueError("union_pages needs at least one page")
    pages = [bind_by_name(f, schema) for f in frames] if schema is not None else frames
    out = pages[0]
    for page in pages[1:]:
        out = out.unionByName(page, allowMissingColumns=True)
    return out


@dataclass(frozen=True)
class Feeds:
    """The four raw feeds of one landing folder, as lazy typed DataFrames."""

    lane_counts: DataFrame
    count_stations: DataFrame
    weather_days: DataFrame
    collisions: DataFrame
    weather_payloads: DataFrame


def feed_path(folder: str, name: str) -> str:
    """Location of a feed inside a landing folder: ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def feed_stream_path(folder: str, name: str) -> str:
    """Path pattern for streaming a feed's pages: exactly ``<name>.parquet``, file or page folder.

    The braces make it a glob, which a file stream source accepts for a
    single landed file as well as for a folder of pages.
    """
    return os.path.join(folder, "{" + f"{name}.parquet" + "}")


def read_feed_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One declared feed from a landing folder."""
    return read_feed(spark, feed_path(folder, name), schemas.FEEDS[name])


def load_feeds(spark: SparkSession, folder: str) -> Feeds:
    """All feeds of a landing folder; nothing is read until an action runs."""
    return Feeds(**{name: read_feed_table(spark, folder, name) for name in schemas.FEEDS})
