"""Placing catalogue events on a timeline and forward-looking labels.

Alignment is a backward as-of merge with a fill limit of one row: each event marks the first
timeline row at or after it, and also the row after that when it falls exactly on a row.
It is computed per (series keys, day bucket) over the union of timeline rows and the events
of that bucket, with two small carries for rows whose neighbours lie in earlier buckets: the
latest event before the bucket (shared by all series) and the series' last row before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.flare import class_rank, fill_and_cast
from ..functions.time import US_PER_MINUTE, from_micros, to_micros
from .buckets import BUCKET, DEFAULT_BUCKET_US, OWN, bucket_expr, with_halo

DEFAULT_HORIZON_MIN = 60


def align_events(timeline: DataFrame, catalogue: DataFrame, keys: Sequence[str] = (),
                 time_col: str = "time", bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Add ``aligned`` (long) and ``aligned_from`` (the datetime of the marking event).

    For row t with previous row p of the same series, let e be the latest catalogue event
    at or before t; ``aligned`` is e's class rank when e exists and p is absent or
    e.datetime >= p, else 0. ``catalogue`` holds ``datetime`` (unique) and ``class``.
    """
    keys = list(keys)
    rows = (timeline.withColumn("_t", to_micros(time_col))
            .withColumn(BUCKET, bucket_expr("_t", bucket_us)))
    events = (catalogue.select(to_micros("datetime").alias("_t"),
                               class_rank("class").cast("long").alias("_rank"))
              .withColumn(BUCKET, bucket_expr("_t", bucket_us)))

    # Latest event before each bucket start, over the distinct buckets of rows and events.
    ev_last = events.groupBy(BUCKET).agg(F.max_by(F.struct("_t", "_rank"), "_t").alias("_ev"))
    row_buckets = rows.select(BUCKET).distinct().withColumn("_ev", F.lit(None).cast(
        "struct<_t:bigint,_rank:bigint>"))
    wb = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    ev_carry = (ev_last.unionByName(row_buckets).groupBy(BUCKET)
                .agg(F.max("_ev").alias("_ev"))
                .select(BUCKET, F.last("_ev", ignorenulls=True).over(wb).alias("_ev_carry")))

    # Each series' last row before each of its buckets.
    wk = Window.partitionBy(*keys).orderBy(BUCKET)
    row_carry = (rows.groupBy(*keys, BUCKET).agg(F.max("_t").alias("_last"))
                 .select(*keys, BUCKET, F.lag("_last").over(wk).alias("_p_carry")))

    # Events of a bucket go to every series that has rows in that bucket.
    series_buckets = row_carry.select(*keys, BUCKET)
    local_events = events.join(series_buckets, BUCKET, "inner")
    marker = F.lit(0)
    union = (rows.withColumn("_kind", F.lit(1))
             .unionByName(local_events.withColumn("_kind", marker), allowMissingColumns=True))
    order = ["_t", "_kind"]
    w_in = (Window.partitionBy(*keys, BUCKET).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0))
    w_prev = (Window.partitionBy(*keys, BUCKET).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    is_event = F.col("_kind") == 0
    scanned = union.withColumns({
        "_ev_in": F.last(F.when(is_event, F.struct("_t", "_rank")), ignorenulls=True).over(w_in),
        "_p_in": F.last(F.when(~is_event, F.col("_t")), ignorenulls=True).over(w_prev),
    }).filter(~is_event)
    joined = (scanned.join(ev_carry, BUCKET, "left").join(row_carry, [*keys, BUCKET], "left"))
    ev = F.coalesce(F.col("_ev_in"), F.col("_ev_carry"))
    p = F.coalesce(F.col("_p_in"), F.col("_p_carry"))
    hit = ev.isNotNull() & (p.isNull() | (ev["_t"] >= p))

    out = joined.withColumns({
        "aligned": F.when(hit, ev["_rank"]).otherwise(F.lit(0)).cast("long"),
        "aligned_from": F.when(hit, from_micros(ev["_t"])),
    })
    return out.select(*timeline.columns, "aligned", "aligned_from")


def forward_max(df: DataFrame, value_col: str, horizons_min: Sequence[int],
                names: Sequence[str], keys: Sequence[str] = (), time_col: str = "time",
                include_current: bool = True, bucket_us: int = DEFAULT_BUCKET_US,
                method: str = "marks") -> DataFrame:
    """Add, per horizon H, the maximum of ``value_col`` over ``[t, t + H)`` (or ``(t, t + H]``
    when ``include_current`` is false), 0 when the frame is empty. Values are at least 0.

    ``method="marks"`` copies the few rows above 0 to the minutes whose frames can reach them and
    joins them to the rows of these minutes. ``method="window"`` uses Spark range frames over day
    buckets (rows x horizon), for columns that are mostly above 0.
    """
    keys = list(keys)
    if method == "marks":
        marks = df.filter(F.col(value_col) > 0)
        return strongest_ahead(df, marks, value_col, horizons_min, names, keys, time_col,
                               include_current)
    if method != "window":
        raise ValueError(f"unknown method {method!r}")
    placed = with_halo(df.withColumn("_t", to_micros(time_col)), "_t", bucket_us,
                       lookahead_us=max(horizons_min) * US_PER_MINUTE)
    cols = {}
    for h, name in zip(horizons_min, names):
        width = h * US_PER_MINUTE
        lo, hi = (0, width - 1) if include_current else (1, width)
        frame = Window.partitionBy(*keys, BUCKET).orderBy("_t").rangeBetween(lo, hi)
        cols[name] = fill_and_cast(F.max(value_col).over(frame))
    out = placed.withColumns(cols).filter(F.col(OWN))
    return out.select(*df.columns, *names)


def strongest_ahead(rows: DataFrame, marks: DataFrame, value_col: str,
                    horizons_min: Sequence[int], names: Sequence[str], keys: Sequence[str] = (),
                    time_col: str = "time", include_current: bool = True) -> DataFrame:
    """Add to ``rows``, per horizon, the highest ``value_col`` of the ``marks`` ahead, or 0.

    Frames are those of :func:`forward_max`. ``marks`` are few rows with the same keys and times.
    """
    keys = list(keys)
    minute = bucket_expr("_t", US_PER_MINUTE)
    reached = F.explode(F.sequence(minute - max(horizons_min), minute))
    # A minute sees the marks of one horizon, at most one for each row and so few on a minute grid.
    marks = (marks.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                          to_micros(time_col).alias("_t"), F.col(value_col).alias("_v"))
             .select(*[f"_k_{k}" for k in keys], reached.alias("_minute_m"),
                     F.struct(F.col("_t").alias("t"), F.col("_v").alias("v")).alias("_mark"))
             .groupBy(*[f"_k_{k}" for k in keys], "_minute_m")
             .agg(F.collect_set("_mark").alias("_marks")))
    same = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    timed = rows.withColumn("_t", to_micros(time_col)).withColumn("_minute", minute)
    joined = timed.join(marks, [F.col("_minute") == F.col("_minute_m"), *same], "left")

    def highest(horizon_min: int) -> Column:
        width = horizon_min * US_PER_MINUTE
        lo, hi = (0, width - 1) if include_current else (1, width)
        ahead = F.filter("_marks", lambda m: (m["t"] - F.col("_t")).between(lo, hi))
        return fill_and_cast(F.array_max(F.transform(ahead, lambda m: m["v"])))

    return joined.select(*rows.columns, *[highest(h).alias(n) for h, n in zip(horizons_min, names)])


def forward_max_label(aligned: DataFrame, keys: Sequence[str] = (), time_col: str = "time",
                      horizon_min: int = DEFAULT_HORIZON_MIN,
                      bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Add ``label``: the strongest aligned rank over ``[t, t + horizon)``, the row included."""
    return forward_max(aligned, "aligned", [horizon_min], ["label"], keys, time_col, True,
                       bucket_us)
