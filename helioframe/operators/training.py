"""Rows of the training table in one pass over a series: features, aligned events and labels.

Each (series keys, day bucket) is gathered once, as times and values with the rows around it that its frames
reach. Everything else about a row is computed there, so neither wide rows nor the minutes before the flares
are ever moved, however many flares there are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from ..functions.flare import class_rank
from ..functions.time import US_PER_MINUTE, to_micros
from .buckets import BUCKET, DEFAULT_BUCKET_US, OWN, bucket_expr, with_halo
from .rolling import DEFAULT_WINDOWS_MIN, feature_columns


def aligned_ranks(times: np.ndarray, before: int | None, events: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """For each of ``times``, the rank of the latest event up to it, or 0 if that event lies before the
    previous time. ``before`` is the time before the first, if any."""
    if not len(events) or not len(times):
        return np.zeros(len(times), np.int64)
    latest = np.searchsorted(events, times, side="right") - 1
    previous = np.append(np.iinfo(np.int64).min if before is None else before, times[:-1])
    return np.where((latest >= 0) & (events[latest] >= previous), ranks[latest], 0)


def strongest_within(times: np.ndarray, ranks: np.ndarray, width: int) -> np.ndarray:
    """The highest of ``ranks`` from each time until ``width`` after it, 0 at least."""
    found = np.zeros(len(times), np.int64)
    for rank in np.unique(ranks[ranks > 0]):
        marked = np.append(times[ranks == rank], np.iinfo(np.int64).max)
        found[marked[np.searchsorted(marked, times)] - times < width] = rank
    return found


def _last_kept(rows: DataFrame, keys: list[str], narrowest_us: int) -> DataFrame:
    """``(keys, bucket, before)``: for each bucket, the last row of earlier ones whose narrowest frame holds
    another row."""
    earlier = Window.partitionBy(*keys).orderBy(BUCKET)
    days = (rows.groupBy(*keys, BUCKET).agg(F.sort_array(F.collect_list("_t")).alias("times"))
            .withColumn("previous", F.lag(F.element_at("times", -1)).over(earlier)))
    near = F.zip_with("times", F.concat(F.array("previous"), F.col("times")),
                      lambda t, p: F.when(t - p < narrowest_us, t))
    return days.select(*keys, BUCKET, F.array_max(near).alias("kept")).select(
        *keys, BUCKET, F.last("kept", ignorenulls=True).over(
            earlier.rowsBetween(Window.unboundedPreceding, -1)).alias("before"))


def _events_of_buckets(buckets: DataFrame, catalogue: DataFrame, horizon_us: int, bucket_us: int) -> DataFrame:
    """``(bucket, events, ranks)`` in order of time: the events that the rows of a bucket and those within
    the horizon after it can follow, the latest event before the bucket included."""
    events = catalogue.select(to_micros("datetime").alias("_t"), class_rank("class").cast("long").alias("_rank"))
    event = F.struct("_t", "_rank")
    held = (with_halo(events, "_t", bucket_us, lookahead_us=horizon_us).groupBy(BUCKET)
            .agg(F.collect_list(event).alias("held"), F.max(F.when(F.col(OWN), event)).alias("last")))
    earlier = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = F.array_compact(F.array(F.last("last", ignorenulls=True).over(earlier)))
    ordered = F.sort_array(F.concat(F.coalesce("held", F.array().cast("array<struct<_t:bigint,_rank:bigint>>")),
                                    carried))
    return (buckets.join(held, BUCKET, "full").select(BUCKET, ordered.alias("_all"))
            .select(BUCKET, F.col("_all._t").alias("events"), F.col("_all._rank").alias("ranks")))


def training_rows(series: DataFrame, catalogue: DataFrame, keys: Sequence[str] = (), horizon_min: int = 60,
                  windows_min: Sequence[int] = DEFAULT_WINDOWS_MIN,
                  bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """``keys..., time, flux_log``, the rolling features and ``label`` of each row that has all features.

    Features are those of :func:`~.rolling.rolling_features`. An event marks rows as in
    :func:`~.labels.align_events`, on the timeline of the rows that are kept, and ``label`` is the strongest
    mark in ``[t, t + horizon)``. ``series`` has unique times and no missing values.
    """
    keys, windows = list(keys), list(windows_min)
    features, horizon_us = feature_columns("flux_log", windows), horizon_min * US_PER_MINUTE
    rows = series.select(*keys, to_micros("time").alias("_t"), "flux_log")
    placed = with_halo(rows, "_t", bucket_us, max(windows) * US_PER_MINUTE, horizon_us).drop(OWN)
    before = _last_kept(rows.withColumn(BUCKET, bucket_expr("_t", bucket_us)), keys, min(windows) * US_PER_MINUTE)
    events = _events_of_buckets(before.select(BUCKET).distinct(), catalogue, horizon_us, bucket_us)
    around = before.join(events, BUCKET).select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.col(BUCKET).alias("_place"), "before", "events", "ranks")
    schema = StructType([*[series.schema[c] for c in (*keys, "time", "flux_log")],
                         *[StructField(n, DoubleType()) for n in features], StructField("label", LongType())])

    def compute(pdf, around):
        import pandas as pd

        if around.empty:
            return pd.DataFrame(columns=schema.names)
        pdf = pdf.sort_values("_t", ignore_index=True)
        values = pd.Series(pdf["flux_log"].to_numpy("float64"), index=pd.to_datetime(pdf["_t"].to_numpy(), unit="us"))
        for w in windows:
            frame = values.rolling(f"{w}min", min_periods=1)
            pdf[f"flux_log_mean_{w}min"] = frame.mean().to_numpy()
            pdf[f"flux_log_std_{w}min"] = frame.std().to_numpy()
        pdf = pdf.dropna(subset=features)
        times, (_, known) = pdf["_t"].to_numpy(), next(around.iterrows())
        marks = aligned_ranks(times, None if pd.isna(known["before"]) else int(known["before"]),
                              np.asarray(known["events"], np.int64), np.asarray(known["ranks"], np.int64))
        pdf = pdf.assign(time=pd.to_datetime(times, unit="us"), label=strongest_within(times, marks, horizon_us))
        return pdf.loc[times // bucket_us == known["_place"], schema.names]

    return (placed.groupBy(*keys, BUCKET)
            .cogroup(around.groupBy(*[f"_k_{k}" for k in keys], "_place")).applyInPandas(compute, schema))
