"""Hourly station volumes maintained from a stream of lane-count pages.

Each micro-batch is reduced to partial station-hour sums and written to its
own folder ``partials/batch_id=<n>``, replacing that folder.  A batch replayed
after a failure therefore rewrites the same rows instead of adding them
twice, and the checkpoint records which pages are done, so a restart neither
repeats nor loses a row.  Late rows simply land in a later batch and add into
their station-hour when the partials are summed; no state store is needed,
however late the rows are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake import schemas
from roadlake.functions.columns import date_from_parts
from roadlake.operators.datasets import hourly_traffic
from roadlake.sources.feeds import batch_limit


def _write_partials(out_dir: str, state_cd: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        partial = hourly_traffic(batch, state_cd).drop("date")
        partial.write.mode("overwrite").parquet(os.path.join(out_dir, "partials", f"batch_id={batch_id}"))

    return write


def start_hourly_traffic_stream(
    spark: SparkSession,
    pages: str,
    out_dir: str,
    checkpoint: str,
    state_cd: int = 36,
    pages_per_batch: int | None = None,
    trigger: dict | None = None,
):
    """Start the stream over landed Parquet pages in ``pages``; returns the StreamingQuery."""
    stream = (
        spark.readStream.schema(schemas.LANE_COUNTS)
        .options(**batch_limit(pages_per_batch))
        .option("recursiveFileLookup", "true")
        .parquet(pages)
    )
    writer = stream.writeStream.foreachBatch(_write_partials(out_dir, state_cd)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _with_date(summed: DataFrame) -> DataFrame:
    return summed.select(
        "station_id",
        "rural_urban",
        date_from_parts("year", "month", "day").alias("date"),
        "year",
        "month",
        "day",
        "day_of_week",
        "week_day",
        "hours",
        "veh_count",
    )


def _base_pointer(out_dir: str) -> str:
    return os.path.join(out_dir, "_base.json")


def _partial_sums(spark: SparkSession, out_dir: str, through: int | None = None) -> DataFrame:
    """The base plus the partial sums of later batches (up to batch ``through`` when given)."""
    import json

    from roadlake.plans.lake import read_small_file

    partials = spark.read.parquet(os.path.join(out_dir, "partials"))
    if through is not None:
        partials = partials.where(F.col("batch_id") <= F.lit(through))
    text = read_small_file(spark, _base_pointer(out_dir))
    if not text:
        return partials.drop("batch_id")
    upto = json.loads(text)["upto"]
    recent = partials.where(F.col("batch_id") > F.lit(upto)).drop("batch_id")
    base = spark.read.parquet(os.path.join(out_dir, "base", f"upto={upto}"))
    return base.unionByName(recent)


def current_hourly_traffic(spark: SparkSession, out_dir: str) -> DataFrame:
    """The maintained hourly traffic: base and newer partial sums added per station-hour, with the date."""
    summed = _partial_sums(spark, out_dir).groupBy(*schemas.TRAFFIC_KEYS).agg(F.sum("veh_count").alias("veh_count"))
    return _with_date(summed)


def compact_hourly_traffic(spark: SparkSession, out_dir: str) -> int:
    """Fold every committed partial into a new base, so later reads skip the folded batches.

    The base is written to a new folder named after the last folded batch and
    only then published by the pointer file, so a reader sees either the old
    or the new base, never a half-written one.  Nothing is deleted.  Returns
    the last folded batch id.
    """
    import json

    from roadlake.plans.lake import write_small_file

    partials = spark.read.parquet(os.path.join(out_dir, "partials"))
    upto = partials.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return -1
    # Only batches committed before this point are folded; later ones stay partials.
    folded = _partial_sums(spark, out_dir, through=upto).groupBy(*schemas.TRAFFIC_KEYS).agg(F.sum("veh_count").alias("veh_count"))
    folded.write.mode("overwrite").parquet(os.path.join(out_dir, "base", f"upto={upto}"))
    write_small_file(spark, _base_pointer(out_dir), json.dumps({"upto": int(upto)}))
    return int(upto)
