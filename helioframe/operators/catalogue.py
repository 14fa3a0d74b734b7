"""Merging event catalogues: union by source and dedup by class priority."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.flare import class_rank

# Source order used to break ties between equally ranked events at one time.
REPORT_SOURCE = 1
SERVICE_SOURCE = 2


def union_sources(reports: DataFrame, service: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Report events and service events as ``datetime, class, source, file_path, seq``, and the
    ``extra`` columns of both."""
    r = reports.select("datetime", "class", F.lit(REPORT_SOURCE).alias("source"),
                       "file_path", F.col("line_no").alias("seq"), *extra)
    s = service.select("datetime", "class", F.lit(SERVICE_SOURCE).alias("source"),
                       F.lit(None).cast("string").alias("file_path"),
                       F.col("row_no").alias("seq"), *extra)
    return r.unionByName(s)


def priority() -> F.Column:
    """Ordering that puts the preferred event first: highest rank, then source, file, line."""
    return F.struct((-class_rank("class")).alias("r"), F.col("source"),
                    F.col("file_path"), F.col("seq"))


def dedup_by_priority(events: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One event per exact datetime: the highest-ranked, ties by source, file path, order.

    A partial aggregate keeps one candidate per datetime on each task before the shuffle, so a
    datetime claimed by very many events costs no more than any other. The ``extra`` columns are
    those of the kept event.
    """
    kept = F.min_by(F.struct("class", *extra), priority())
    return (events.groupBy("datetime").agg(kept.alias("kept"))
            .select("datetime", "kept.class", *[f"kept.{c}" for c in extra]))
