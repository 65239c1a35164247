"""Cleaned crash points and daily totals maintained from a stream of collision pages.

Each batch drops the crashes that earlier batches have written and adds the
others in a folder of its own, which a replay replaces; so a restart neither
repeats nor loses a row.  The crashes are laid out by date, and a batch reads
back only the days it brings.  The totals of those days are then recomputed
and replaced.  No state is kept besides these datasets.

Alternatively, streaming ``dropDuplicates`` remembers every crash seen in the
checkpoint, and a second stream keeps the totals.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake import schemas
from roadlake.functions.columns import is_geolocated
from roadlake.operators.datasets import PERIOD_2020, daily_incidents, incidents_in_period
from roadlake.sources.feeds import batch_limit


INCIDENT_SCHEMA = T.StructType(
    [
        T.StructField("crash_time", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("persons_injured", T.LongType()),
        T.StructField("persons_killed", T.LongType()),
        T.StructField("date", T.DateType()),
    ]
)


def clean_incident_stream(collisions_stream: DataFrame, period=PERIOD_2020) -> DataFrame:
    """Streaming form of the incident cleaning: period, geolocated, deduplicated."""
    rows = incidents_in_period(collisions_stream, period).where(is_geolocated())
    return rows.dropDuplicates(list(schemas.INCIDENT_COLUMNS))


def _create_empty(spark: SparkSession, schema: T.StructType | str, path: str) -> None:
    """A dataset that can be read before its first rows arrive."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy("date").parquet(path)


def _append_unseen(out_dir: str, daily_dir: str | None = None):
    """foreachBatch writer that keeps only crashes absent from earlier batches, and their days' totals."""
    key = list(schemas.INCIDENT_COLUMNS)
    stored = T.StructType([*INCIDENT_SCHEMA.fields, T.StructField("batch_id", T.LongType())])

    def write(batch: DataFrame, batch_id: int) -> None:
        from roadlake.plans.lake import path_exists

        spark = batch.sparkSession
        # At most the days of the period.  As plain values they limit the scan to the folders of these days.
        days = F.col("date").isin([row["date"] for row in batch.select("date").distinct().collect()])
        fresh = batch.dropDuplicates(key).withColumn("__h", F.xxhash64(*key))
        if path_exists(spark, out_dir):
            earlier = (
                spark.read.schema(stored).parquet(out_dir)
                .where((F.col("batch_id") < F.lit(batch_id)) & days)
                .select(*[F.col(c).alias(f"h_{c}") for c in key])
                .withColumn("h___h", F.xxhash64(*[F.col(f"h_{c}") for c in key]))
            )
            same = [F.col("date") == F.col("h_date"), F.col("__h") == F.col("h___h")] + [
                F.col(c).eqNullSafe(F.col(f"h_{c}")) for c in key if c != "date"
            ]
            fresh = fresh.join(earlier, same, "left_anti")
        # A day's crashes come together in few files; a day with very many is split.
        (
            fresh.drop("__h").hint("rebalance", "date")
            .write.mode("overwrite")
            .partitionBy("date")
            .parquet(os.path.join(out_dir, f"batch_id={batch_id}"))
        )
        if daily_dir:
            _replace_totals(current_incidents(spark, out_dir).where(days), daily_dir)

    return write


def start_incident_dedup_stream(
    spark: SparkSession,
    pages: str,
    out_dir: str,
    checkpoint: str,
    period=PERIOD_2020,
    pages_per_batch: int | None = None,
    trigger: dict | None = None,
    dedup: str = "table",
    daily_dir: str | None = None,
):
    """Stream landed collision pages into the deduplicated incidents dataset at ``out_dir``.

    ``dedup="table"`` keeps no state: each batch drops the crashes already
    written by earlier batches, found by an anti-join against the same days of
    the dataset (equi-joined on a row hash, confirmed column by column with
    NULLs equal).  With ``daily_dir`` it also keeps the daily totals there.
    ``dedup="state"`` suppresses copies with a streaming ``dropDuplicates``,
    whose state grows with the distinct crashes; :func:`start_daily_incidents_stream`
    keeps the totals then.
    """
    if dedup == "table":
        _create_empty(spark, INCIDENT_SCHEMA, out_dir)
        if daily_dir:
            _create_empty(spark, DAILY_SCHEMA, daily_dir)
        stream = (
            spark.readStream.schema(schemas.COLLISIONS)
            .options(**batch_limit(pages_per_batch))
            .option("recursiveFileLookup", "true")
            .parquet(pages)
        )
        rows = incidents_in_period(stream, period).where(is_geolocated())
        writer = rows.writeStream.foreachBatch(_append_unseen(out_dir, daily_dir)).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"availableNow": True})).start()
    if dedup != "state":
        raise ValueError(f"unknown dedup mode {dedup!r}")
    if daily_dir:
        raise ValueError("daily_dir needs dedup='table'")
    stream = (
        spark.readStream.schema(schemas.COLLISIONS)
        .options(**batch_limit(pages_per_batch))
        .option("recursiveFileLookup", "true")
        .parquet(pages)
    )
    writer = (
        clean_incident_stream(stream, period)
        .writeStream.format("parquet")
        .partitionBy("date")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_incidents(spark: SparkSession, out_dir: str) -> DataFrame:
    """The maintained incidents, read through the file sink's log (only committed batches);
    batch folders of the table mode are read whole."""
    df = spark.read.schema(INCIDENT_SCHEMA).parquet(out_dir)
    types = {f.name: f.dataType for f in INCIDENT_SCHEMA.fields}
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in schemas.INCIDENT_COLUMNS])


DAILY_SCHEMA = "date date, total_incidents bigint, total_injured bigint, total_killed bigint"


def _replace_totals(incidents: DataFrame, daily_dir: str) -> None:
    """Write the totals of the days in ``incidents``, which holds all crashes of those days."""
    totals = daily_incidents(incidents).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    totals.partitionBy("date").parquet(daily_dir)


def _update_daily(incidents_dir: str, daily_dir: str):
    def update(batch: DataFrame, batch_id: int) -> None:
        # At most the days of the period.  As plain values they limit the scan to the folders of these days.
        days = [row["date"] for row in batch.select("date").distinct().collect()]
        _replace_totals(current_incidents(batch.sparkSession, incidents_dir).where(F.col("date").isin(days)), daily_dir)

    return update


def start_daily_incidents_stream(
    spark: SparkSession,
    incidents_dir: str,
    daily_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
):
    """Keep per-date totals current by following the deduplicated incidents dataset as a stream.

    Each batch recomputes the totals of exactly the dates it touched from the
    whole incidents dataset, so replays and late crashes give the same totals.
    """
    # Without a crash there is no batch, and the totals are an empty dataset.
    _create_empty(spark, DAILY_SCHEMA, daily_dir)
    stream = spark.readStream.schema(INCIDENT_SCHEMA).parquet(incidents_dir)
    writer = stream.writeStream.foreachBatch(_update_daily(incidents_dir, daily_dir)).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_daily_incidents(spark: SparkSession, daily_dir: str) -> DataFrame:
    """The maintained daily totals with their declared column order and types."""
    return spark.read.schema(DAILY_SCHEMA).parquet(daily_dir).select(*schemas.DAILY_INCIDENT_COLUMNS)


def stream_paths(base: str) -> dict:
    """Standard sub-folders of a streaming deployment rooted at ``base``."""
    return {
        name: os.path.join(base, name)
        for name in ("incidents", "incidents_checkpoint", "daily", "daily_checkpoint")
    }
