"""Session settings sized for a run over a given input volume."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Target bytes of one shuffle partition and of one file split.
PARTITION_BYTES = 256 * 1024 * 1024


def recommended_conf(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Settings for a run reading about ``input_bytes`` on ``total_cores`` executor cores.

    Shuffle partitions are sized so each holds about 256 MB (at least two per
    core); adaptive execution coalesces small ones and splits skewed ones at
    run time.  The RocksDB state store keeps the crash deduplication state
    off the JVM heap.
    """
    partitions = max(2 * total_cores, -(-int(input_bytes) // PARTITION_BYTES))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def apply(spark: SparkSession, conf: dict[str, str]) -> None:
    """Set the runtime-modifiable settings of ``conf`` on a session."""
    for key, value in conf.items():
        spark.conf.set(key, value)
