"""Choosing spans of time that don't overlap, and finding the span that holds an event.

A greedy choice looks sequential: each chosen span decides which comes next. Here every span is linked to
the first one after its end, and links are doubled: after k rounds a link leads 2^k chosen spans ahead,
so the number of joins is logarithmic in the length of a chain. A span that no earlier one reaches is
chosen whatever comes before it, so chains only run through groups of overlapping spans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .buckets import DEFAULT_BUCKET_US, bucket_expr, carry_last


def _uncovered(spans: DataFrame, keys: list[str], bucket_us: int) -> DataFrame:
    """Add ``_free``: no earlier span of the series reaches the start of this one."""
    placed = spans.withColumn("_b", bucket_expr("start_us", bucket_us))
    before = Window.partitionBy(*keys, "_b").orderBy("start_us").rowsBetween(
        Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    reach = (placed.groupBy(*keys, "_b").agg(F.max("end_us").alias("_reach"))
             .select(*keys, "_b", F.max("_reach").over(earlier).alias("_reach")))
    covered = F.greatest(F.max("end_us").over(before), F.col("_reach")) >= F.col("start_us")
    return (placed.join(reach, [*keys, "_b"])
            .select(*spans.columns, (~F.coalesce(covered, F.lit(False))).alias("_free")))


def _next_starts(spans: DataFrame, keys: list[str], bucket_us: int) -> DataFrame:
    """``(keys, start_us, next_us)``: the first start after the end of each span, null for the last."""
    # Going back in time, the latest start seen before an end is the first one after it.
    starts = spans.select(*keys, (-F.col("start_us")).alias("_t"), F.lit(1).alias("_kind"),
                          F.col("start_us").alias("_start"), F.lit(None).cast("long").alias("start_us"))
    ends = spans.select(*keys, (-F.col("end_us")).alias("_t"), F.lit(0).alias("_kind"),
                        F.lit(None).cast("long").alias("_start"), "start_us")
    both = starts.unionByName(ends).withColumn("_b", bucket_expr("_t", bucket_us))
    seen = carry_last(both, keys, "_b", ["_t", "_kind"], F.col("_start"), "next_us")
    return seen.filter("_kind = 0").select(*keys, "start_us", "next_us")


def first_disjoint(spans: DataFrame, keys: Sequence[str] = (),
                   bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """The spans that a pass in the order of time chooses: each the first to start after the end of the
    one before.

    ``spans`` holds ``keys``, ``start_us`` (unique in a series) and ``end_us``, both inclusive.
    """
    keys = list(keys)
    marked = materialize(_uncovered(spans, keys, bucket_us))
    chosen = marked.filter("_free").select(*keys, "start_us")
    free = chosen.withColumnRenamed("start_us", "next_us")
    links = materialize(_next_starts(spans, keys, bucket_us).filter("next_us is not null")
                        .join(free, [*keys, "next_us"], "left_anti"))
    while not links.isEmpty():
        reached = links.join(chosen, [*keys, "start_us"]).select(
            *keys, F.col("next_us").alias("start_us"))
        chosen = materialize(chosen.unionByName(reached))
        further = links.select(*keys, F.col("start_us").alias("next_us"), F.col("next_us").alias("_then"))
        links = materialize(links.join(further, [*keys, "next_us"])
                            .select(*keys, "start_us", F.col("_then").alias("next_us")))
    return marked.join(chosen, [*keys, "start_us"]).select(*spans.columns)


def count_inside(spans: DataFrame, times: DataFrame, time_us: str,
                 bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Add ``inside``: the number of ``times`` from ``start_us`` to ``end_us``, both inclusive.

    The spans are those of one series and don't overlap, so a time lies in the latest span that starts
    at or before it, or in none.
    """
    rows = (spans.select(F.col("start_us").alias("_t"), F.struct("start_us", "end_us").alias("_span"))
            .withColumn("_kind", F.lit(0))
            .unionByName(times.select(F.col(time_us).alias("_t"), F.lit(1).alias("_kind")),
                         allowMissingColumns=True)
            .withColumn("_b", bucket_expr("_t", bucket_us)))
    found = carry_last(rows, [], "_b", ["_t", "_kind"], F.col("_span"), "_last")
    counts = (found.filter((F.col("_kind") == 1) & (F.col("_t") <= F.col("_last.end_us")))
              .groupBy(F.col("_last.start_us").alias("start_us")).agg(F.count("*").alias("inside")))
    return spans.join(counts, "start_us", "left").select(
        *spans.columns, F.coalesce("inside", F.lit(0)).cast("long").alias("inside"))
