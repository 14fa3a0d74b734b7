"""One-minute series from raw samples: dedup, binning, dense grid and short-gap fill.

Raw samples are the only large input. They cross the network once, for the per-time dedup; the
per-minute mean then gathers partial means. Everything after that works on one row per minute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.flux import clipped_log10
from ..functions.time import US_PER_MINUTE, floor_micros, from_micros, minute_start, to_micros
from .buckets import DEFAULT_BUCKET_US, bucket_expr

GAP_LIMIT = 5


def dedup_keep_first(samples: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per (keys, time): the one with the lowest ``(file_path, row_no)``.

    Values are ignored, so a null sample of an earlier file wins over a valid later one.
    Output ``keys..., time, flux, file_path, row_no``.
    """
    keys = list(keys)
    first = F.min_by(F.struct("flux", "file_path", "row_no"), F.struct("file_path", "row_no"))
    return (samples.groupBy(*keys, "time").agg(first.alias("s"))
            .select(*keys, "time", "s.flux", "s.file_path", "s.row_no"))


def minute_bins(samples: DataFrame, keys: Sequence[str] = (),
                step_us: int = US_PER_MINUTE) -> DataFrame:
    """Occupied bins of deduplicated samples: ``keys..., bin_us, flux, n_samples, n_valid,
    max_flux, n_raw_valid`` (valid samples before dedup, which decide whether a minute is
    occupied).

    ``samples`` holds ``time``, ``flux`` (null for missing), ``file_path`` and ``row_no``. Repeats
    of a time are reduced before rows cross the network, and only partial means are gathered by
    bin, so neither a stuck clock nor a crowded minute fills one task.
    """
    keys = list(keys)
    start = (minute_start("time") if step_us == US_PER_MINUTE
             else floor_micros(to_micros("time"), step_us))
    first = F.min_by(F.col("flux"), F.struct("file_path", "row_no"))
    # The bin follows from the time, so it is not moved with the samples.
    deduped = samples.groupBy(*keys, "time").agg(first.alias("flux"), F.count("flux").alias("_raw_valid"))
    return deduped.groupBy(*keys, start.alias("bin_us")).agg(
        F.avg("flux").alias("flux"),
        F.count(F.lit(1)).alias("n_samples"),
        F.count("flux").alias("n_valid"),
        F.max("flux").alias("max_flux"),
        F.sum("_raw_valid").alias("n_raw_valid"))


def _series_bounds(bins: DataFrame, keys: list[str]) -> DataFrame:
    """Per series: first and last bin of the grid, first and last valid bin with values."""
    valid = F.col("flux").isNotNull()
    return bins.groupBy(*keys).agg(
        F.min("bin_us").alias("grid_lo"), F.max("bin_us").alias("grid_hi"),
        F.min_by(F.struct("bin_us", "flux"), F.when(valid, F.col("bin_us"))).alias("first_valid"),
        F.max_by(F.struct("bin_us", "flux"), F.when(valid, F.col("bin_us"))).alias("last_valid"))


def dense_grid(bins: DataFrame, keys: Sequence[str] = (), step_us: int = US_PER_MINUTE,
               bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Every bin from each series' first to last occupied bin: ``keys..., bin_us``.

    Buckets of the span are listed per series (a few rows per day), spread by (keys, bucket),
    and each bucket's bins are generated in its own task.
    """
    keys = list(keys)
    bounds = bins.groupBy(*keys).agg(F.min("bin_us").alias("lo"), F.max("bin_us").alias("hi"))
    buckets = bounds.select(*keys, "lo", "hi", F.explode(F.sequence(
        bucket_expr("lo", bucket_us), bucket_expr("hi", bucket_us))).alias("b"))
    buckets = buckets.repartition(*[F.col(k) for k in keys], F.col("b"))
    first = F.greatest(F.col("lo"), F.col("b") * F.lit(bucket_us))
    first = first + F.pmod(F.lit(step_us) - F.pmod(first, F.lit(step_us)), F.lit(step_us))
    last = F.least(F.col("hi"), (F.col("b") + 1) * F.lit(bucket_us) - 1)
    return buckets.select(*keys, F.explode(F.sequence(first, last, F.lit(step_us))).alias("bin_us"))


def fill_gaps(bins: DataFrame, keys: Sequence[str] = (), limit: int = GAP_LIMIT,
              step_us: int = US_PER_MINUTE, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Valid bins plus the null bins that time-linear interpolation fills.

    ``bins`` has ``keys..., bin_us, flux`` with one row per occupied bin (flux null when every
    sample of the bin was missing). A missing bin is filled when it lies within ``limit`` bins
    of a valid bin on either side, with the value on the line through the nearest valid bins
    before and after it; before the first or after the last valid bin, up to ``limit`` bins
    copy that bin's value (never beyond the grid's first or last bin). Output
    ``keys..., bin_us, flux, filled``. Only filled bins are generated, so a long outage costs
    at most ``2 * limit`` rows.
    """
    keys = list(keys)
    valid = bins.filter(F.col("flux").isNotNull()).select(*keys, "bin_us", "flux")
    valid = valid.withColumn("_b", bucket_expr("bin_us", bucket_us))
    w = Window.partitionBy(*keys, "_b").orderBy("bin_us")
    inner = valid.withColumn("_next", F.lead(F.struct("bin_us", "flux")).over(w))
    # The next valid bin of a bucket's last valid bin is the first valid bin of the next
    # non-empty bucket: one summary row per bucket, shifted by a window over the summaries.
    firsts = valid.groupBy(*keys, "_b").agg(F.min_by(F.struct("bin_us", "flux"), "bin_us")
                                            .alias("_first"))
    wb = Window.partitionBy(*keys).orderBy("_b")
    carry = firsts.select(*keys, "_b", F.lead("_first").over(wb).alias("_carry"))
    linked = (inner.join(carry, [*keys, "_b"], "left")
              .withColumn("_next", F.coalesce("_next", "_carry")).drop("_carry"))

    gap = ((F.col("_next.bin_us") - F.col("bin_us")) / F.lit(step_us)).cast("long") - 1
    lim = F.lit(limit).cast("long")
    ks = F.when(gap <= 2 * lim, F.sequence(F.lit(1).cast("long"), gap)).otherwise(
        F.concat(F.sequence(F.lit(1).cast("long"), lim), F.sequence(gap - lim + 1, gap)))
    inner_fill = (linked.filter(F.col("_next").isNotNull() & (gap >= 1))
                  .select(*keys, "bin_us", "flux", F.col("_next.flux").alias("_nf"),
                          gap.alias("_g"), F.explode(ks).alias("_k"))
                  .select(*keys,
                          (F.col("bin_us") + F.col("_k") * F.lit(step_us)).alias("bin_us"),
                          (F.col("flux") + (F.col("_nf") - F.col("flux"))
                           * F.col("_k") / (F.col("_g") + 1)).alias("flux")))

    bounds = _series_bounds(bins, keys).filter(F.col("first_valid").isNotNull())
    lead_n = F.least(lim, ((F.col("first_valid.bin_us") - F.col("grid_lo")) / F.lit(step_us))
                     .cast("long"))
    tail_n = F.least(lim, ((F.col("grid_hi") - F.col("last_valid.bin_us")) / F.lit(step_us))
                     .cast("long"))
    head = (bounds.filter(lead_n >= 1)
            .select(*keys, F.col("first_valid.bin_us").alias("_a"),
                    F.col("first_valid.flux").alias("flux"),
                    F.explode(F.sequence(F.lit(1).cast("long"), lead_n)).alias("_k"))
            .select(*keys, (F.col("_a") - F.col("_k") * F.lit(step_us)).alias("bin_us"), "flux"))
    tail = (bounds.filter(tail_n >= 1)
            .select(*keys, F.col("last_valid.bin_us").alias("_a"),
                    F.col("last_valid.flux").alias("flux"),
                    F.explode(F.sequence(F.lit(1).cast("long"), tail_n)).alias("_k"))
            .select(*keys, (F.col("_a") + F.col("_k") * F.lit(step_us)).alias("bin_us"), "flux"))

    kept = valid.select(*keys, "bin_us", "flux", F.lit(False).alias("filled"))
    fills = inner_fill.unionByName(head).unionByName(tail).withColumn("filled", F.lit(True))
    return kept.unionByName(fills)


def log_series(filled: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``keys..., time, flux_log`` from filled bins: log10 after clipping at 1e-10."""
    keys = list(keys)
    return filled.select(*keys, from_micros("bin_us").alias("time"),
                         clipped_log10("flux").alias("flux_log"))
