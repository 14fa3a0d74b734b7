"""Writing stage outputs.

Outputs are Parquet folders written with Spark's committer: the folder is replaced on
overwrite and a ``_SUCCESS`` marker appears only after every task's files are committed, so a
folder with the marker is complete and one without it is never read as input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  sort_by: Sequence[str] = ()) -> None:
    """Overwrite ``path`` with ``df`` as Parquet, optionally partitioned and range-sorted.

    Sorting uses range partitioning, so the files of the folder are ordered end to end
    without sending all rows through one task.
    """
    out = df
    if sort_by:
        out = out.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
    # Partitions without new rows go too, whatever the session's overwrite mode is.
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a fully committed output (its success marker exists)."""
    fs, hpath = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, SUCCESS_MARKER)))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def quarantine(rows: DataFrame, reason_col: str, path: str) -> None:
    """Write the rows that carry a reason to their own Parquet table at ``path``, overwriting."""
    from pyspark.sql import functions as F

    write_parquet(rows.filter(F.col(reason_col).isNotNull()), path)
