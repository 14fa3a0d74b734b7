"""What precedes flares: the rise of flux before events and each minute's flare history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.flare import class_rank
from ..functions.time import US_PER_HOUR, US_PER_MINUTE, bucket_of, to_micros
from ..operators.buckets import DEFAULT_BUCKET_US, bucket_expr
from ..session import materialize
from .catalogue import merged_catalogue
from .flux import clean_flux
from .training import kept_rows

RANKS = (1, 2, 3, 4)
STRONG_RANK = 3


def onset_features(catalogue: DataFrame, series: DataFrame, minutes: int = 15) -> DataFrame:
    """Per event, the slope of log flux a minute over the whole minutes that end before it.

    Each event looks up the minutes before it, so the series is joined by equality. The slope is
    null with fewer than two minutes.
    """
    last = bucket_of(to_micros("datetime") - US_PER_MINUTE, US_PER_MINUTE)
    first = F.ceil((to_micros("datetime") - minutes * US_PER_MINUTE) / US_PER_MINUTE).cast("long")
    probes = catalogue.select("datetime", F.posexplode(F.sequence(first, last)).alias("at", "minute"))
    points = series.select(bucket_of(to_micros("time"), US_PER_MINUTE).alias("minute"), "flux_log")
    slope = (F.when(F.count("*") < 2, None).when(F.min("flux_log") == F.max("flux_log"), 0.0)
             .otherwise(F.regr_slope("flux_log", F.col("at").cast("double"))))
    rises = (probes.join(points, "minute").groupBy("datetime")
             .agg(F.count("*").alias("minutes"), slope.alias("rise_rate")))
    return (catalogue.join(rises, "datetime", "left")
            .select("datetime", "class", F.coalesce("minutes", F.lit(0)).cast("long").alias("minutes"),
                    "rise_rate"))


def flare_onset_features(spark: SparkSession, root: str) -> DataFrame:
    """How fast log flux rises in the 15 minutes before each catalogue event."""
    return onset_features(materialize(merged_catalogue(spark, root)), clean_flux(spark, root))


def history_features(timeline: DataFrame, catalogue: DataFrame, window_hours: int = 24,
                     bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Add to each ``time`` the number and highest rank of the events in the window up to it, and
    the minutes since the last strong event.

    An event adds one to the count of its rank at its time and takes it back when the window has
    passed, so every count is a running sum: within a day bucket, plus the total of earlier ones.
    """
    name = f"{window_hours}h"
    events = catalogue.select(to_micros("datetime").alias("at"), class_rank("class").alias("rank"))
    strong = F.when(F.col("rank") >= STRONG_RANK, F.col("at"))
    changes = events.select("at", "rank", F.lit(1).alias("change"), strong.alias("strong")).unionByName(
        events.select((F.col("at") + window_hours * US_PER_HOUR).alias("at"), "rank",
                      F.lit(-1).alias("change"), F.lit(None).cast("long").alias("strong")))
    counts = {"n_all": F.col("change")} | {
        f"n_{r}": F.when(F.col("rank") == r, F.col("change")).otherwise(0) for r in RANKS}
    rows = (timeline.select(to_micros("time").alias("at"), "time")
            .unionByName(changes.withColumns(counts).drop("rank", "change"), allowMissingColumns=True)
            .withColumn("bucket", bucket_expr("at", bucket_us)))

    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = (rows.groupBy("bucket").agg(*[F.sum(c).alias(c) for c in counts], F.max("strong").alias("strong"))
              .select("bucket", *[F.sum(c).over(earlier).alias(f"{c}_before") for c in counts],
                      F.max("strong").over(earlier).alias("strong_before")))
    # Changes at a row's very time come before the row.
    so_far = (Window.partitionBy("bucket").orderBy("at", F.col("time").isNotNull())
              .rowsBetween(Window.unboundedPreceding, 0))
    running = rows.select("bucket", "time", "at", *[F.sum(c).over(so_far).alias(c) for c in counts],
                          F.max("strong").over(so_far).alias("strong"))
    found = running.filter(F.col("time").isNotNull()).join(totals, "bucket")

    def active(c: str) -> F.Column:
        return F.coalesce(c, F.lit(0)) + F.coalesce(f"{c}_before", F.lit(0))

    top = F.greatest(F.lit(0), *[F.when(active(f"n_{r}") > 0, r) for r in RANKS])
    since = F.col("at") - F.coalesce("strong", "strong_before")
    return found.select("time", active("n_all").cast("long").alias(f"events_{name}"),
                        top.cast("long").alias(f"max_rank_{name}"),
                        bucket_of(since, US_PER_MINUTE).alias("minutes_since_m"))


def flare_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Recent flares before each training minute."""
    kept = materialize(kept_rows(clean_flux(spark, root)).select("time"))
    return history_features(kept, materialize(merged_catalogue(spark, root)))
