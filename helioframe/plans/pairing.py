"""Report events and event-service flares paired one to one, so a flare that both list counts once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import US_PER_MINUTE, to_micros, whole_seconds_between
from ..operators.matching import match_one_to_one
from ..session import materialize
from .catalogue import catalogue_inputs


def match_events(reports: DataFrame, service: DataFrame, window_min: int = 5) -> DataFrame:
    """One row for each pair of events at most ``window_min`` apart, and for each event left alone.

    The closest events pair first, of equally close ones those first in their file. Classes play no part.
    """
    def numbered(events: DataFrame) -> DataFrame:
        return materialize(events.withColumns({"id": F.monotonically_increasing_id(), "us": to_micros("datetime")}))

    reports, service = numbered(reports), numbered(service)
    pairs = match_one_to_one(reports.select("id", "us", "file_path", "line_no"), service.select("id", "us", "row_no"),
                             window_min * US_PER_MINUTE, ["file_path", "line_no"], ["row_no"])
    left = reports.select(F.col("id").alias("left_id"), "file_path", "line_no",
                          F.col("datetime").alias("report_time"), F.col("class").alias("report_class"))
    right = service.select(F.col("id").alias("right_id"), "row_no", F.col("datetime").alias("hek_time"),
                           F.col("class").alias("hek_class"))
    return (left.join(pairs, "left_id", "left").join(right, "right_id", "full")
            .select("file_path", "line_no", "report_time", "report_class", "row_no", "hek_time", "hek_class",
                    whole_seconds_between("report_time", "hek_time").alias("offset_seconds")))


def match_events_one_to_one(spark: SparkSession, root: str) -> DataFrame:
    """Every report event and service flare once, with its partner in the other source if it has one."""
    return match_events(*catalogue_inputs(spark, root))
