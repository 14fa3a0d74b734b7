"""Loading the raw input tables.

Each raw table is one Parquet dataset named after the table under a root folder. Times are
zone-less (``timestamp_ntz``); zoned timestamps are converted by their wall-clock value.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

RAW_TABLES = ("flux_samples", "archive_files", "report_lines", "hek_events")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root`` with zone-less timestamps."""
    df = spark.read.parquet(table_path(root, name))
    zoned = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampType)]
    if zoned:
        df = df.withColumns({c: F.col(c).cast("timestamp_ntz") for c in zoned})
    return df


def read_inputs(spark: SparkSession, root: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}
