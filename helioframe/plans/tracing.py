"""Where training labels come from: the catalogue event and the input row behind each positive label.

A wrong label is mended at its origin, so every positive minute is traced back through the forward label
and the alignment to the line of a report, or the row of the event service, that caused it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import US_PER_MINUTE, to_micros
from ..operators.buckets import bucket_expr
from ..operators.catalogue import REPORT_SOURCE, SERVICE_SOURCE, dedup_by_priority, union_sources
from ..operators.labels import align_events
from ..session import materialize
from .catalogue import catalogue_inputs
from .flux import clean_flux
from .training import _ALL_CTES, LABEL_HORIZON_MIN, kept_rows

ORIGIN = ("source", "file_path", "seq")


def catalogue_with_origin(reports: DataFrame, service: DataFrame) -> DataFrame:
    """The merged catalogue with the input row of each kept event: ``source`` is 'report', with
    ``file_path`` and ``line_no``, or 'hek', with ``row_no``."""
    def of(source: int, column: str) -> Column:
        return F.when(F.col("source") == source, F.col(column))

    return dedup_by_priority(union_sources(reports, service), ORIGIN).select(
        "datetime", "class",
        F.when(F.col("source") == REPORT_SOURCE, "report").otherwise("hek").alias("source"),
        of(REPORT_SOURCE, "file_path").alias("file_path"), of(REPORT_SOURCE, "seq").alias("line_no"),
        of(SERVICE_SOURCE, "seq").alias("row_no"))


def first_strongest_mark(rows: DataFrame, marks: DataFrame,
                         horizon_min: int = LABEL_HORIZON_MIN) -> DataFrame:
    """``(time, label, marked_time, datetime)`` of the ``rows`` with a mark in ``[time, time + horizon)``.

    ``marks`` holds ``time``, ``aligned`` (above 0) and ``aligned_from``. The strongest mark counts, and
    the earliest of equals. Marks are few: each is copied to the minutes that can see it.
    """
    minute = bucket_expr("_t", US_PER_MINUTE)
    seen = (marks.withColumn("_t", to_micros("time"))
            .select(F.explode(F.sequence(minute - horizon_min, minute)).alias("_minute"),
                    F.col("_t").alias("_mark_t"), F.col("time").alias("marked_time"), "aligned",
                    F.col("aligned_from").alias("datetime")))
    ahead = F.col("_mark_t") - F.col("_t")
    best = F.max_by(F.struct("aligned", "marked_time", "datetime"), F.struct("aligned", -F.col("_mark_t")))
    return (rows.select("time", to_micros("time").alias("_t")).withColumn("_minute", minute)
            .join(seen, "_minute").filter(ahead.between(0, horizon_min * US_PER_MINUTE - 1))
            .groupBy("time").agg(best.alias("best"))
            .select("time", F.col("best.aligned").alias("label"), "best.marked_time", "best.datetime"))


def label_origins(series: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The event and input row behind each training row with a label of 1 or more.

    ``catalogue`` is that of :func:`catalogue_with_origin`.
    """
    kept = materialize(kept_rows(series).select("time"))
    catalogue = materialize(catalogue)
    marks = align_events(kept, catalogue).filter("aligned > 0")
    return first_strongest_mark(kept, marks).join(catalogue, "datetime").select(
        "time", "label", "marked_time", "datetime", "class", "source", "file_path", "line_no", "row_no")


def trace_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every positive training label with the report line or service row that caused it."""
    return label_origins(clean_flux(spark, root), catalogue_with_origin(*catalogue_inputs(spark, root)))


TRACE_LABELS_SQL = _ALL_CTES + r""",
origins AS (
  SELECT * FROM ranked_events
  QUALIFY row_number() OVER (
    PARTITION BY datetime
    ORDER BY CASE substr(class, 1, 1) WHEN 'X' THEN 4 WHEN 'M' THEN 3 WHEN 'C' THEN 2
                                      WHEN 'B' THEN 1 WHEN 'A' THEN 1 ELSE 0 END DESC,
             source, file_path, seq) = 1
),
traced AS (
  SELECT l.time, l.label, min(a.time) AS marked_time
  FROM labelled l JOIN aligned a
    ON a.time >= l.time AND a.time < l.time + INTERVAL 60 MINUTE AND a.aligned = l.label
  WHERE l.label >= 1 GROUP BY 1, 2
)
SELECT t.time, t.label, t.marked_time, o.datetime, o.class,
       CASE o.source WHEN 1 THEN 'report' ELSE 'hek' END AS source,
       CASE o.source WHEN 1 THEN o.file_path END AS file_path,
       CASE o.source WHEN 1 THEN o.seq END AS line_no,
       CASE o.source WHEN 2 THEN o.seq END AS row_no
FROM traced t ASOF JOIN origins o ON t.marked_time >= o.datetime"""
