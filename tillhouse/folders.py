"""Hadoop file system helpers, and scratch space under the session's checkpoint directory."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_local

_PATH_SENTINEL = "\n//\n"

# Concurrent writers let a task keep one file open per partition instead of sorting all its rows first.
_MAX_OPEN_FILES = 8
CONCURRENT_WRITER_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)
}
# Size row groups so that all open files together buffer no more than a single file does by default.
_ROW_GROUP_BYTES = 2**27 // _MAX_OPEN_FILES


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a folder that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    jvm = spark._jvm
    paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.globStatus(hadoop_path)
    )
    # Join the paths in the JVM to fetch them all in a single Py4J call.
    joined_paths = (
        jvm.scala.Predef.genericWrapArray(paths).mkString(_PATH_SENTINEL)
        if paths
        else ""
    )
    return sorted(filter(None, joined_paths.split(_PATH_SENTINEL)))


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI with special characters escaped."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``, which is shared by all executors and outlives them.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new folder as Parquet and read it back.

    This truncates the lineage, lets the result survive executor loss, and gives the optimizer
    size statistics.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def materialize_result(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a result in a new work folder, so that it outlives the scratch tables it was derived from."""
    return materialize(df, new_work_folder(df.sparkSession, prefix))


class ScratchSpace:
    """Context manager that stores a job's intermediate tables in a dedicated folder and deletes it on exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._own_folder = new_work_folder(spark, "scratch")

    def table(self, df: DataFrame) -> DataFrame:
        return materialize(df, self.new_path())

    def partitioned_table(self, df: DataFrame, *partition_cols: str) -> DataFrame:
        """Materialize a table partitioned by ``partition_cols`` to enable partition pruning.

        Intended for a small number of partitions, written with ``CONCURRENT_WRITER_CONF``.
        """
        path = self.new_path()
        df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            path, partitionBy=partition_cols
        )
        return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))

    def new_path(self) -> str:
        return f"{self._own_folder}/{uuid.uuid4().hex}"

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_exc_info) -> None:
        file_system, hadoop_path = _resolve_hadoop_path(self.spark, self._own_folder)
        file_system.delete(hadoop_path, True)
