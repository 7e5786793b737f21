"""Size limits that can be tuned through the Spark session's configuration."""

from pyspark.sql import SparkSession

MAX_GROUP_ROWS_KEY = "spark.tickloom.maxGroupRows"
TASK_ROWS_KEY = "spark.tickloom.taskRows"
MAX_BROADCAST_BYTES_KEY = "spark.tickloom.maxBroadcastBytes"
MAX_BATCH_BYTES_KEY = "spark.tickloom.maxBatchBytes"
SYMBOL_BUCKETS_KEY = "spark.tickloom.symbolBuckets"


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key for a single task. Larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, "250000"))


def task_rows(spark: SparkSession) -> int:
    """Return the target number of rows per sort task. Larger inputs use more tasks."""
    return int(spark.conf.get(TASK_ROWS_KEY, "500000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum uncompressed size, in bytes, of the broadcast side of a join."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(32 * 2**20)))


def symbol_buckets(spark: SparkSession) -> int:
    """Return the number of symbol buckets per day for a new incremental table. The default scales with cluster size."""
    return int(
        spark.conf.get(
            SYMBOL_BUCKETS_KEY,
            str(min(max(spark.sparkContext.defaultParallelism // 4, 2), 256)),
        )
    )


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input file bytes per micro-batch, so that a backlog is committed incrementally."""
    return int(spark.conf.get(MAX_BATCH_BYTES_KEY, str(256 * 2**30)))
