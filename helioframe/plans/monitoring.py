"""Approximate monitoring statistics that stay cheap at any scale.

Quantiles use Spark's streaming quantile sketch (``percentile_approx``) and distinct minutes are
counted in bitmaps; both are partial aggregates, so no group is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import US_PER_MINUTE, month_start, to_micros
from .flux import _measured, clean_flux_by_platform

QUANTILE_LEVELS = (0.25, 0.5, 0.75, 0.99)
# Sketch accuracy: the rank error of an estimate is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_flux_quantiles(spark: SparkSession, root: str) -> DataFrame:
    series = clean_flux_by_platform(spark, root)
    q = F.percentile_approx("flux_log", list(QUANTILE_LEVELS), QUANTILE_ACCURACY)
    out = (series.groupBy("platform", month_start("time").alias("month"))
           .agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    names = ["q25", "q50", "q75", "q99"]
    return out.select("platform", "month", "n",
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_active_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Minutes with a valid value, per platform and month.

    A month's minutes fit two bitmaps of fixed size, so one pass over the samples is enough and
    bitmaps are combined before the shuffle, whatever the number of samples.
    """
    month = month_start("time")
    minute = F.floor((to_micros("time") - to_micros(month.cast("timestamp_ntz"))) / US_PER_MINUTE)
    valid = F.when(F.col("flux").isNotNull(), minute)
    seen = (_measured(spark, root)
            .select("platform", month.alias("month"), valid.alias("minute"))
            .groupBy("platform", "month", F.bitmap_bucket_number("minute").alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("minute")).alias("bits")))
    return (seen.groupBy("platform", "month")
            .agg(F.sum(F.when(F.col("part").isNull(), 0).otherwise(F.bitmap_count("bits")))
                 .alias("minutes_est")))
