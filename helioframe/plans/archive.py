"""Reports over the raw archive listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import US_PER_DAY, to_micros
from ..sources.tables import read_table

DEFAULT_LAG_DAYS = 7


def archive_inventory_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per platform and instrument: files, bytes, covered days and second versions."""
    a = read_table(spark, root, "archive_files").filter(
        F.col("platform").isNotNull() & F.col("instrument").isNotNull())
    day = F.col("coverage_start").cast("date")
    return a.groupBy("platform", "instrument").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").cast("long").alias("total_bytes"),
        F.count_distinct(day).alias("days"),
        F.min(day).alias("first_day"), F.max(day).alias("last_day"),
        F.count(F.when(F.col("file_path").contains("_v2-"), 1)).alias("second_versions"))


def late_arrivals(spark: SparkSession, root: str, lag_days: float = DEFAULT_LAG_DAYS) -> DataFrame:
    """Files written more than ``lag_days`` after the end of the day they cover."""
    a = read_table(spark, root, "archive_files").filter(F.col("coverage_end").isNotNull())
    delay_us = to_micros("modified_at") - to_micros("coverage_end")
    return (a.filter(delay_us > F.lit(int(lag_days * US_PER_DAY)))
            .select("file_path", "platform", "coverage_end", "modified_at",
                    F.floor(delay_us / F.lit(US_PER_DAY)).cast("long").alias("delay_days")))


ARCHIVE_INVENTORY_SUMMARY_SQL = r"""
SELECT platform, instrument, count(*) AS files, sum(size_bytes) AS total_bytes,
       count(DISTINCT CAST(coverage_start AS DATE)) AS days,
       min(CAST(coverage_start AS DATE)) AS first_day, max(CAST(coverage_start AS DATE)) AS last_day,
       count(*) FILTER (WHERE contains(file_path, '_v2-')) AS second_versions
FROM archive_files WHERE platform IS NOT NULL AND instrument IS NOT NULL GROUP BY 1, 2"""

LATE_ARRIVALS_SQL = r"""
SELECT file_path, platform, coverage_end, modified_at,
       CAST(floor(epoch_us(modified_at - coverage_end) / 86400000000) AS BIGINT) AS delay_days
FROM archive_files
WHERE coverage_end IS NOT NULL AND modified_at - coverage_end > INTERVAL 7 DAY"""
