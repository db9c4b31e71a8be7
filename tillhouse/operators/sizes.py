"""Size-based broadcast and partitioning helpers. Sizes are optimizer estimates, so no Spark job is triggered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Spark's minimum file split size. Even a split this small takes seconds to parse when it contains text.
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_TASK_BYTES = 2**18
_MAX_TASK_BYTES = 2**27


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the estimated storage size in bytes, or a very large value if Spark has no estimate."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_parsing_tasks(spark: SparkSession, size_bytes: int) -> int:
    """Return the task count for parsing text of this size: one per core, unless tasks would be too small or large."""
    return max(
        min(get_default_parallelism(spark), size_bytes // _MIN_TASK_BYTES),
        size_bytes // _MAX_TASK_BYTES + 1,
    )


def repartition_if_small(
    df: DataFrame, partition_key: str, size_bytes: int | None = None
) -> DataFrame:
    """Repartition input that is expensive to parse if it has too few file splits to use all cores."""
    spark = df.sparkSession
    size = estimate_size_bytes(df) if size_bytes is None else size_bytes
    num_tasks = estimate_parsing_tasks(spark, size)
    return (
        df.repartition(num_tasks, partition_key)
        if num_tasks > 1 and size < get_default_parallelism(spark) * _MIN_SPLIT_BYTES
        else df
    )
