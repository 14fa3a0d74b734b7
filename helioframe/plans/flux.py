"""Flux jobs: the cleaned one-minute log series and the sensor-quality reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import (US_PER_DAY, US_PER_HOUR, US_PER_MINUTE, floor_micros, from_micros,
                              month_start, to_micros)
from ..operators.agreement import daily_differences
from ..operators.buckets import DEFAULT_BUCKET_US
from ..operators.series import (GAP_LIMIT, dedup_keep_first as _dedup, dense_grid, fill_gaps,
                                log_series, minute_bins)
from ..session import materialize
from ..sources import sensors
from ..sources.tables import read_table
from .workspace import stored


def flux_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "flux_samples"), read_table(spark, root, "archive_files")


def valued_samples(samples: DataFrame, archive_files: DataFrame) -> DataFrame:
    """Samples of files that have a measure, with ``flux`` = the measure's value."""
    return sensors.with_measure(samples, archive_files).select(
        "file_path", "row_no", "time", "platform", "flux")


def clean_series(samples: DataFrame, archive_files: DataFrame, keys: Sequence[str] = (),
                 limit: int = GAP_LIMIT, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """``keys..., time, flux_log``: deduped, one-minute means, short gaps filled, log10."""
    bins = minute_bins(valued_samples(samples, archive_files), keys).select(*keys, "bin_us", "flux")
    # In order, neighbouring minutes compress well, here and when they are gathered by day.
    bins = stored(bins.sortWithinPartitions(*keys, "bin_us"), "minute-bins")
    filled = fill_gaps(bins, keys, limit=limit, bucket_us=bucket_us)
    return log_series(filled, keys).filter(F.col("flux_log").isNotNull())


def clean_flux(spark: SparkSession, root: str) -> DataFrame:
    """All platforms merged into one one-minute log-flux series."""
    samples, archive = flux_inputs(spark, root)
    return clean_series(samples, archive)


def clean_flux_by_platform(spark: SparkSession, root: str) -> DataFrame:
    """One cleaned series per platform."""
    samples, archive = flux_inputs(spark, root)
    return clean_series(samples, archive, keys=("platform",))


def resolve_measure(spark: SparkSession, root: str) -> DataFrame:
    return sensors.resolve_measure(read_table(spark, root, "archive_files"))


def scan_sensor_files(spark: SparkSession, root: str) -> DataFrame:
    samples, archive = flux_inputs(spark, root)
    return sensors.scan_sensor_files(samples, archive)


def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    samples, archive = flux_inputs(spark, root)
    return _dedup(sensors.scan_sensor_files(samples, archive))


def _grid_bins(spark: SparkSession, root: str) -> DataFrame:
    samples, archive = flux_inputs(spark, root)
    return materialize(minute_bins(valued_samples(samples, archive)))


def resample_mean(spark: SparkSession, root: str) -> DataFrame:
    """Dense one-minute grid of means; empty bins present with null flux and 0 samples."""
    bins = _grid_bins(spark, root)
    grid = dense_grid(bins)
    out = grid.join(bins, "bin_us", "left")
    return out.select(from_micros("bin_us").alias("time"), "flux",
                      F.coalesce("n_samples", F.lit(0)).cast("long").alias("n_samples"))


def interpolate_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Dense grid after short-gap fill, with ``filled`` marking bins that gained a value."""
    bins = _grid_bins(spark, root)
    grid = dense_grid(bins)
    filled = fill_gaps(bins)
    out = grid.join(filled, "bin_us", "left")
    return out.select(from_micros("bin_us").alias("time"), "flux",
                      F.coalesce("filled", F.lit(False)).alias("filled"))


def minute_means_by_platform(spark: SparkSession, root: str) -> DataFrame:
    """Per platform and occupied minute: samples, valid samples, mean and max flux."""
    samples, archive = flux_inputs(spark, root)
    bins = minute_bins(valued_samples(samples, archive), keys=("platform",))
    return bins.select("platform", from_micros("bin_us").alias("time"), "n_samples", "n_valid",
                       F.col("flux").alias("mean_flux"), "max_flux")


def _periodic_summary(series: DataFrame, width_us: int, label: str) -> DataFrame:
    t = to_micros("time")
    return (series.withColumn(label, from_micros(floor_micros(t, width_us)))
            .groupBy("platform", label)
            .agg(F.count(F.lit(1)).alias("minutes"), F.avg("flux_log").alias("mean_log"),
                 F.min("flux_log").alias("min_log"), F.max("flux_log").alias("max_log"),
                 F.min_by("time", F.struct((-F.col("flux_log")).alias("v"), F.col("time")))
                 .alias("max_time")))


def hourly_flux_summary(spark: SparkSession, root: str) -> DataFrame:
    return _periodic_summary(clean_flux_by_platform(spark, root), US_PER_HOUR, "hour")


def daily_peak_flux(spark: SparkSession, root: str) -> DataFrame:
    s = _periodic_summary(clean_flux_by_platform(spark, root), US_PER_DAY, "day")
    return s.select("platform", F.col("day").cast("date").alias("day"), "minutes",
                    F.col("max_log").alias("peak_log"), F.col("max_time").alias("peak_time"),
                    F.col("min_log").alias("low_log"))


def flux_log_histogram(spark: SparkSession, root: str) -> DataFrame:
    series = clean_flux_by_platform(spark, root)
    bin_ = F.floor(F.col("flux_log") * 10).cast("long")
    return (series.groupBy("platform", month_start("time").alias("month"), bin_.alias("bin"))
            .agg(F.count(F.lit(1)).alias("n")))


def platform_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per platform pair and day: shared minutes and log-flux differences."""
    found = daily_differences(clean_flux_by_platform(spark, root)).filter("platform_a < platform_b")
    return found.select("platform_a", "platform_b", "day", F.col("minutes").alias("shared_minutes"),
                        (F.col("apart") / F.col("minutes")).alias("mean_diff"),
                        (F.col("apart_abs") / F.col("minutes")).alias("mean_abs_diff"),
                        F.col("apart_max").alias("max_abs_diff"))


def _measured(spark: SparkSession, root: str) -> DataFrame:
    """Every sample with its file's measure (null when none) and measure value."""
    samples, archive = flux_inputs(spark, root)
    return sensors.with_measure(samples, archive, how="left")


def flux_value_census(spark: SparkSession, root: str) -> DataFrame:
    samples, archive = flux_inputs(spark, root)
    measures = sensors.resolve_measure(archive).filter(F.col("measure").isNotNull())
    joined = samples.join(measures, "file_path")
    raw = F.lit(None).cast("double")
    for name in reversed(sensors.MEASURE_CANDIDATES):
        raw = F.when(F.col("measure") == name, F.col(name).cast("double")).otherwise(raw)
    v = raw
    nan = F.isnan(v)
    return (joined.withColumn("_v", v).groupBy("file_path", "measure").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_v").isNull(), 1)).alias("n_null"),
        F.count(F.when(F.isnan("_v"), 1)).alias("n_nan"),
        F.count(F.when(F.col("_v") == -9999.0, 1)).alias("n_fill"),
        F.count(F.when(F.col("_v") == 0.0, 1)).alias("n_zero"),
        F.count(F.when((F.col("_v") < 0) & (F.col("_v") != -9999.0) & ~F.isnan("_v"), 1))
        .alias("n_negative"),
        F.count(F.when((F.col("_v") > 0) & ~F.isnan("_v"), 1)).alias("n_positive"))
        .select("file_path", "measure", "n_rows", "n_null", "n_nan", "n_fill", "n_zero",
                "n_negative", "n_positive"))


def coverage_by_platform_day(spark: SparkSession, root: str) -> DataFrame:
    """Files, samples, distinct times, nulls and occupied minutes of each platform and day."""
    m = _measured(spark, root).filter(F.col("platform").isNotNull() & F.col("time").isNotNull())
    minute = floor_micros(to_micros("time"), US_PER_MINUTE)
    return m.groupBy("platform", F.col("time").cast("date").alias("day")).agg(
        F.count_distinct("file_path").alias("files"), F.count(F.lit(1)).alias("samples"),
        F.count_distinct("time").alias("distinct_times"),
        F.count(F.when(F.col("flux").isNull(), 1)).alias("null_values"),
        F.count_distinct(F.when(F.col("flux").isNotNull(), minute)).alias("occupied_minutes"))


def duplicate_time_report(spark: SparkSession, root: str) -> DataFrame:
    """Per file: repeated times, repeats whose first copy is null, and times other files have too."""
    m = _measured(spark, root).filter(F.col("platform").isNotNull() & F.col("time").isNotNull())
    per_time = (m.groupBy("file_path", "platform", "time")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.min_by(F.col("flux").isNull(), "row_no").alias("first_null"),
                     F.count("flux").alias("valid")))
    # A window over one platform's time holds one row for each file that has it.
    files = F.count(F.lit(1)).over(Window.partitionBy("platform", "time"))
    return (per_time.withColumn("n_files", files).groupBy("file_path", "platform")
            .agg(F.sum("n").cast("long").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_times"),
                 F.count(F.when(F.col("first_null") & (F.col("valid") > 0), 1)).alias("null_first"),
                 F.count(F.when(F.col("n_files") > 1, 1)).alias("shared_times"))
            .withColumn("repeated", F.col("rows") - F.col("distinct_times"))
            .select("file_path", "platform", "rows", "distinct_times", "repeated", "null_first",
                    "shared_times"))


def occupied_minutes(spark: SparkSession, root: str) -> DataFrame:
    """``platform, bin_us``: minutes holding at least one valid measure value."""
    m = _measured(spark, root).filter(F.col("flux").isNotNull())
    return (m.select("platform", floor_micros(to_micros("time"), US_PER_MINUTE).alias("bin_us"))
            .distinct())


def gaps_between(occupied: DataFrame, keys: Sequence[str], limit: int = GAP_LIMIT,
                 bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Runs of unoccupied minutes strictly between occupied ones, per series."""
    from ..operators.buckets import bucket_expr

    keys = list(keys)
    occ = occupied.withColumn("_b", bucket_expr("bin_us", bucket_us))
    w = Window.partitionBy(*keys, "_b").orderBy("bin_us")
    inner = occ.withColumn("_next", F.lead("bin_us").over(w))
    firsts = occ.groupBy(*keys, "_b").agg(F.min("bin_us").alias("_first"))
    carry = firsts.select(*keys, "_b", F.lead("_first").over(
        Window.partitionBy(*keys).orderBy("_b")).alias("_carry"))
    linked = inner.join(carry, [*keys, "_b"], "left").withColumn(
        "_next", F.coalesce("_next", "_carry"))
    missing = ((F.col("_next") - F.col("bin_us")) / F.lit(US_PER_MINUTE)).cast("long") - 1
    return (linked.filter(F.col("_next").isNotNull() & (missing >= 1))
            .select(*keys, from_micros(F.col("bin_us") + US_PER_MINUTE).alias("gap_start"),
                    from_micros(F.col("_next") - US_PER_MINUTE).alias("gap_end"),
                    missing.alias("missing"),
                    (missing <= 2 * limit).alias("fillable")))


def flux_gap_inventory(spark: SparkSession, root: str) -> DataFrame:
    return gaps_between(materialize(occupied_minutes(spark, root)), ["platform"])


def skipped_file_report(spark: SparkSession, root: str) -> DataFrame:
    samples, archive = flux_inputs(spark, root)
    xrs = archive.filter((F.col("instrument") == "XRS") & F.col("file_path").endswith(".nc"))
    measures = sensors.resolve_measure(archive)
    has_rows = samples.select("file_path").distinct().withColumn("_rows", F.lit(True))
    j = xrs.join(measures, "file_path", "left").join(has_rows, "file_path", "left")
    reason = (F.when(F.col("_rows").isNull(), "unreadable")
              .when(F.col("measure").isNull(), "no_measure"))
    return (j.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("file_path", "platform", "reason", "size_bytes"))


def file_overlap_report(spark: SparkSession, root: str) -> DataFrame:
    samples = read_table(spark, root, "flux_samples")
    ranges = samples.groupBy("file_path", "platform").agg(
        F.min("time").alias("lo"), F.max("time").alias("hi"))
    a = ranges.select(F.col("file_path").alias("file_a"), "platform",
                      F.col("lo").alias("lo_a"), F.col("hi").alias("hi_a"))
    b = ranges.select(F.col("file_path").alias("file_b"), "platform",
                      F.col("lo").alias("lo_b"), F.col("hi").alias("hi_b"))
    # One row per file; files of a platform-day overlap only with files of nearby days, so
    # the pair search is an equi-join on platform and day of each file's range, then exact.
    def days(lo, hi):
        return F.sequence(F.col(lo).cast("date"), F.col(hi).cast("date"))
    a_d = a.withColumn("_d", F.explode(days("lo_a", "hi_a")))
    b_d = b.withColumn("_d", F.explode(days("lo_b", "hi_b")))
    # The pairs are few; only the samples of their files are compared by time.
    pairs = (a_d.join(b_d, ["platform", "_d"])
             .filter((F.col("file_a") < F.col("file_b")) & (F.col("lo_a") <= F.col("hi_b"))
                     & (F.col("lo_b") <= F.col("hi_a")))
             .select("file_a", "file_b", "platform", "lo_a", "hi_a", "lo_b", "hi_b")
             .dropDuplicates(["file_a", "file_b"]))
    pairs = materialize(pairs)
    paired = pairs.select(F.explode(F.array("file_a", "file_b")).alias("file_path")).distinct()
    times = (samples.select("file_path", "platform", "time").join(paired, "file_path", "left_semi")
             .distinct())
    ta = times.select(F.col("file_path").alias("file_a"), "platform", "time")
    tb = times.select(F.col("file_path").alias("file_b"), "platform", "time")
    shared = (ta.join(tb, ["platform", "time"]).filter(F.col("file_a") < F.col("file_b"))
              .groupBy("file_a", "file_b").agg(F.count(F.lit(1)).alias("shared_times")))
    out = pairs.join(shared, ["file_a", "file_b"], "left")
    return out.select("file_a", "file_b", "platform",
                      F.greatest("lo_a", "lo_b").alias("overlap_start"),
                      F.least("hi_a", "hi_b").alias("overlap_end"),
                      F.coalesce("shared_times", F.lit(0)).cast("long").alias("shared_times"))


# Reference SQL (DuckDB) over views named after the raw tables; the fragments are common table
# expressions that the statements compose.

MEASURE_CTE = r"""
measures AS (
  SELECT file_path,
         CASE WHEN list_contains(variables, 'xrsb_flux') THEN 'xrsb_flux'
              WHEN list_contains(variables, 'xrsb') THEN 'xrsb'
              WHEN list_contains(variables, 'flux') THEN 'flux' END AS measure
  FROM archive_files WHERE suffix(file_path, '.nc')
),
valued AS (
  SELECT s.file_path, s.row_no, s.time, s.platform,
         CASE WHEN isnan(v) THEN NULL ELSE v END AS flux
  FROM (SELECT s.*, m.measure,
               CAST(CASE m.measure WHEN 'xrsb_flux' THEN s.xrsb_flux WHEN 'xrsb' THEN s.xrsb
                                   ELSE s.flux END AS DOUBLE) AS v
        FROM flux_samples s JOIN measures m USING (file_path)
        WHERE m.measure IS NOT NULL) s
)"""

FIRST_PER_TIME_CTE = r"""
firsts AS (
  SELECT time, flux, file_path, row_no FROM valued
  QUALIFY row_number() OVER (PARTITION BY time ORDER BY file_path, row_no) = 1
),
bins AS (
  SELECT date_trunc('minute', time) AS bin, avg(flux) AS flux, count(*) AS n_samples
  FROM firsts GROUP BY 1
),
grid AS (
  SELECT unnest(generate_series(min(bin), max(bin), INTERVAL 1 MINUTE)) AS bin FROM bins
),
dense AS (
  SELECT g.bin, b.flux, coalesce(b.n_samples, 0) AS n_samples
  FROM grid g LEFT JOIN bins b USING (bin)
),
anchored AS (
  SELECT bin, flux, n_samples,
    last_value(CASE WHEN flux IS NOT NULL THEN bin END IGNORE NULLS)
      OVER (ORDER BY bin ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a_t,
    last_value(flux IGNORE NULLS)
      OVER (ORDER BY bin ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a_v,
    first_value(CASE WHEN flux IS NOT NULL THEN bin END IGNORE NULLS)
      OVER (ORDER BY bin ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b_t,
    first_value(flux IGNORE NULLS)
      OVER (ORDER BY bin ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b_v
  FROM dense
),
interpolated AS (
  SELECT bin, n_samples, flux AS raw,
    CASE
      WHEN flux IS NOT NULL THEN flux
      WHEN a_t IS NOT NULL AND b_t IS NOT NULL
           AND (date_diff('minute', a_t, bin) <= 5 OR date_diff('minute', bin, b_t) <= 5)
        THEN a_v + (b_v - a_v) * date_diff('minute', a_t, bin) / date_diff('minute', a_t, b_t)
      WHEN a_t IS NULL AND b_t IS NOT NULL AND date_diff('minute', bin, b_t) <= 5 THEN b_v
      WHEN b_t IS NULL AND a_t IS NOT NULL AND date_diff('minute', a_t, bin) <= 5 THEN a_v
    END AS flux
  FROM anchored
)"""

RESOLVE_MEASURE_SQL = "WITH" + MEASURE_CTE + "\nSELECT file_path, measure FROM measures"
DEDUP_KEEP_FIRST_SQL = ("WITH" + MEASURE_CTE + "," + FIRST_PER_TIME_CTE
                        + "\nSELECT time, flux, file_path, row_no FROM firsts")
RESAMPLE_MEAN_SQL = ("WITH" + MEASURE_CTE + "," + FIRST_PER_TIME_CTE
                     + "\nSELECT bin AS time, flux, n_samples FROM dense")
INTERPOLATE_GAPS_SQL = ("WITH" + MEASURE_CTE + "," + FIRST_PER_TIME_CTE
                        + "\nSELECT bin AS time, flux, (raw IS NULL AND flux IS NOT NULL) AS filled"
                        " FROM interpolated")
CLEAN_FLUX_CTE = r"""
clean_flux AS (
  SELECT bin AS time, log10(greatest(flux, 1e-10)) AS flux_log
  FROM interpolated WHERE flux IS NOT NULL
)"""
CLEAN_FLUX_SQL = ("WITH" + MEASURE_CTE + "," + FIRST_PER_TIME_CTE + "," + CLEAN_FLUX_CTE
                  + "\nSELECT time, flux_log FROM clean_flux")


def minutes_changed_by_late_files(spark: SparkSession, root: str, cutoff=None,
                                  rel_tol: float = 1e-9) -> DataFrame:
    """Minutes of the cleaned series that differ once files written after ``cutoff`` count."""
    import datetime as _dt

    cutoff = cutoff or _dt.datetime(2022, 7, 1)
    samples, archive = flux_inputs(spark, root)
    c = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    early = archive.filter(F.col("modified_at") < c).select("file_path")
    before = clean_series(samples.join(early, "file_path", "left_semi"), archive)
    after = clean_series(samples, archive)
    j = (before.withColumnRenamed("flux_log", "flux_log_before")
         .join(after.withColumnRenamed("flux_log", "flux_log_after"), "time", "full"))
    b, a = F.col("flux_log_before"), F.col("flux_log_after")
    differs = (b.isNull() | a.isNull()
               | (F.abs(a - b) > F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b))))
    return j.filter(differs).select("time", "flux_log_before", "flux_log_after")

# The same series stages per platform: one grid, fill and log per platform.
PLATFORM_SERIES_CTE = r"""
p_firsts AS (
  SELECT platform, time, flux, file_path, row_no FROM valued
  QUALIFY row_number() OVER (PARTITION BY platform, time ORDER BY file_path, row_no) = 1
),
p_bins AS (
  SELECT platform, date_trunc('minute', time) AS bin, avg(flux) AS flux, count(*) AS n_samples,
         count(flux) AS n_valid, max(flux) AS max_flux
  FROM p_firsts GROUP BY 1, 2
),
p_grid AS (
  SELECT platform, unnest(generate_series(min(bin), max(bin), INTERVAL 1 MINUTE)) AS bin
  FROM p_bins GROUP BY platform
),
p_dense AS (
  SELECT g.platform, g.bin, b.flux FROM p_grid g LEFT JOIN p_bins b USING (platform, bin)
),
p_anchored AS (
  SELECT platform, bin, flux,
    last_value(CASE WHEN flux IS NOT NULL THEN bin END IGNORE NULLS) OVER w_back AS a_t,
    last_value(flux IGNORE NULLS) OVER w_back AS a_v,
    first_value(CASE WHEN flux IS NOT NULL THEN bin END IGNORE NULLS) OVER w_fwd AS b_t,
    first_value(flux IGNORE NULLS) OVER w_fwd AS b_v
  FROM p_dense
  WINDOW w_back AS (PARTITION BY platform ORDER BY bin
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w_fwd AS (PARTITION BY platform ORDER BY bin
                   ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
platform_series AS (
  SELECT platform, bin AS time, log10(greatest(v, 1e-10)) AS flux_log FROM (
    SELECT platform, bin,
      CASE
        WHEN flux IS NOT NULL THEN flux
        WHEN a_t IS NOT NULL AND b_t IS NOT NULL
             AND (date_diff('minute', a_t, bin) <= 5 OR date_diff('minute', bin, b_t) <= 5)
          THEN a_v + (b_v - a_v) * date_diff('minute', a_t, bin) / date_diff('minute', a_t, b_t)
        WHEN a_t IS NULL AND b_t IS NOT NULL AND date_diff('minute', bin, b_t) <= 5 THEN b_v
        WHEN b_t IS NULL AND a_t IS NOT NULL AND date_diff('minute', a_t, bin) <= 5 THEN a_v
      END AS v
    FROM p_anchored) WHERE v IS NOT NULL
)"""

_PLATFORM = "WITH" + MEASURE_CTE + "," + PLATFORM_SERIES_CTE

SCAN_SENSOR_FILES_SQL = ("WITH" + MEASURE_CTE + r"""
SELECT file_path, row_no, time, flux, platform FROM valued
QUALIFY row_number() OVER (PARTITION BY file_path, time ORDER BY row_no) = 1""")

CLEAN_FLUX_BY_PLATFORM_SQL = _PLATFORM + "\nSELECT platform, time, flux_log FROM platform_series"

MINUTE_MEANS_BY_PLATFORM_SQL = (_PLATFORM + "\nSELECT platform, bin AS time, n_samples, n_valid, "
                                "flux AS mean_flux, max_flux FROM p_bins")

HOURLY_FLUX_SUMMARY_SQL = _PLATFORM + r"""
SELECT platform, date_trunc('hour', time) AS hour, count(*) AS minutes, avg(flux_log) AS mean_log,
       min(flux_log) AS min_log, max(flux_log) AS max_log,
       min(time) FILTER (WHERE flux_log = mx) AS max_time
FROM (SELECT *, max(flux_log) OVER (PARTITION BY platform, date_trunc('hour', time)) AS mx
      FROM platform_series)
GROUP BY 1, 2"""

DAILY_PEAK_FLUX_SQL = _PLATFORM + r"""
SELECT platform, CAST(time AS DATE) AS day, count(*) AS minutes, max(flux_log) AS peak_log,
       min(time) FILTER (WHERE flux_log = mx) AS peak_time, min(flux_log) AS low_log
FROM (SELECT *, max(flux_log) OVER (PARTITION BY platform, CAST(time AS DATE)) AS mx
      FROM platform_series)
GROUP BY 1, 2"""

FLUX_LOG_HISTOGRAM_SQL = _PLATFORM + r"""
SELECT platform, CAST(date_trunc('month', time) AS DATE) AS month,
       CAST(floor(flux_log * 10) AS BIGINT) AS bin, count(*) AS n
FROM platform_series GROUP BY 1, 2, 3"""

PLATFORM_AGREEMENT_SQL = _PLATFORM + r"""
SELECT a.platform AS platform_a, b.platform AS platform_b, CAST(a.time AS DATE) AS day,
       count(*) AS shared_minutes, avg(a.flux_log - b.flux_log) AS mean_diff,
       avg(abs(a.flux_log - b.flux_log)) AS mean_abs_diff,
       max(abs(a.flux_log - b.flux_log)) AS max_abs_diff
FROM platform_series a JOIN platform_series b ON a.time = b.time AND a.platform < b.platform
GROUP BY 1, 2, 3"""

_RAW_MEASURED = r"""
measured AS (
  SELECT s.*, m.measure,
         CASE m.measure WHEN 'xrsb_flux' THEN s.xrsb_flux WHEN 'xrsb' THEN s.xrsb
                        WHEN 'flux' THEN s.flux END AS raw_v
  FROM flux_samples s LEFT JOIN (
    SELECT file_path, CASE WHEN list_contains(variables, 'xrsb_flux') THEN 'xrsb_flux'
                           WHEN list_contains(variables, 'xrsb') THEN 'xrsb'
                           WHEN list_contains(variables, 'flux') THEN 'flux' END AS measure
    FROM archive_files WHERE suffix(file_path, '.nc')) m USING (file_path)
),
measured_v AS (
  SELECT *, CASE WHEN isnan(raw_v) THEN NULL ELSE raw_v END AS v FROM measured
)"""

FLUX_VALUE_CENSUS_SQL = "WITH" + _RAW_MEASURED + r"""
SELECT file_path, measure, count(*) AS n_rows,
       count(*) FILTER (WHERE raw_v IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(raw_v)) AS n_nan,
       count(*) FILTER (WHERE raw_v = -9999) AS n_fill,
       count(*) FILTER (WHERE raw_v = 0) AS n_zero,
       count(*) FILTER (WHERE raw_v < 0 AND raw_v <> -9999 AND NOT isnan(raw_v)) AS n_negative,
       count(*) FILTER (WHERE raw_v > 0 AND NOT isnan(raw_v)) AS n_positive
FROM measured WHERE measure IS NOT NULL GROUP BY 1, 2"""

COVERAGE_BY_PLATFORM_DAY_SQL = "WITH" + _RAW_MEASURED + r"""
SELECT platform, CAST(time AS DATE) AS day, count(DISTINCT file_path) AS files,
       count(*) AS samples, count(DISTINCT time) AS distinct_times,
       count(*) FILTER (WHERE v IS NULL) AS null_values,
       count(DISTINCT date_trunc('minute', time)) FILTER (WHERE v IS NOT NULL) AS occupied_minutes
FROM measured_v GROUP BY 1, 2"""

DUPLICATE_TIME_REPORT_SQL = "WITH" + _RAW_MEASURED + r""",
per_time AS (
  SELECT file_path, platform, time, count(*) AS n, count(v) AS valid,
         arg_min(v IS NULL, row_no) AS first_null
  FROM measured_v GROUP BY 1, 2, 3
),
shared AS (SELECT platform, time, count(*) AS n_files FROM per_time GROUP BY 1, 2)
SELECT file_path, platform, sum(n) AS rows, count(*) AS distinct_times,
       sum(n) - count(*) AS repeated,
       count(*) FILTER (WHERE first_null AND valid > 0) AS null_first,
       count(*) FILTER (WHERE n_files > 1) AS shared_times
FROM per_time JOIN shared USING (platform, time) GROUP BY 1, 2"""

FLUX_GAP_INVENTORY_SQL = "WITH" + _RAW_MEASURED + r""",
occ AS (SELECT DISTINCT platform, date_trunc('minute', time) AS m FROM measured_v WHERE v IS NOT NULL),
nxt AS (SELECT platform, m, lead(m) OVER (PARTITION BY platform ORDER BY m) AS n FROM occ)
SELECT platform, m + INTERVAL 1 MINUTE AS gap_start, n - INTERVAL 1 MINUTE AS gap_end,
       date_diff('minute', m, n) - 1 AS missing, date_diff('minute', m, n) - 1 <= 10 AS fillable
FROM nxt WHERE n IS NOT NULL AND date_diff('minute', m, n) > 1"""

SKIPPED_FILE_REPORT_SQL = r"""
SELECT a.file_path, a.platform,
       CASE WHEN NOT EXISTS (SELECT 1 FROM flux_samples s WHERE s.file_path = a.file_path)
              THEN 'unreadable' ELSE 'no_measure' END AS reason,
       a.size_bytes
FROM archive_files a
WHERE a.instrument = 'XRS' AND suffix(a.file_path, '.nc')
  AND (NOT EXISTS (SELECT 1 FROM flux_samples s WHERE s.file_path = a.file_path)
       OR NOT coalesce(list_contains(a.variables, 'xrsb_flux') OR list_contains(a.variables, 'xrsb')
                       OR list_contains(a.variables, 'flux'), false))"""

FILE_OVERLAP_REPORT_SQL = r"""
WITH r AS (SELECT file_path, platform, min(time) AS lo, max(time) AS hi FROM flux_samples GROUP BY 1, 2),
t AS (SELECT DISTINCT file_path, platform, time FROM flux_samples)
SELECT a.file_path AS file_a, b.file_path AS file_b, a.platform,
       greatest(a.lo, b.lo) AS overlap_start, least(a.hi, b.hi) AS overlap_end,
       (SELECT count(*) FROM t ta JOIN t tb ON ta.time = tb.time AND ta.platform = tb.platform
        WHERE ta.file_path = a.file_path AND tb.file_path = b.file_path) AS shared_times
FROM r a JOIN r b ON a.platform = b.platform AND a.file_path < b.file_path
                 AND a.lo <= b.hi AND b.lo <= a.hi"""

SELECT_OBSERVATIONS_SQL = r"""
SELECT file_path, platform, coverage_start, coverage_end FROM archive_files
WHERE instrument = 'XRS' AND suffix(file_path, '.nc')
  AND coverage_start <= TIMESTAMP '2025-07-26 00:00:00'
  AND coverage_end >= TIMESTAMP '2012-01-01 00:00:00'"""

_SERIES_CTE_NAMES = ("measures", "valued", "firsts", "bins", "grid", "dense", "anchored",
                     "interpolated", "clean_flux")


def clean_series_ctes(prefix: str, samples_table: str) -> str:
    """The merged-series fragments with every name prefixed, reading ``samples_table``."""
    import re

    text = MEASURE_CTE + "," + FIRST_PER_TIME_CTE + "," + CLEAN_FLUX_CTE
    for name in _SERIES_CTE_NAMES:
        text = re.sub(rf"\b{name}\b", f"{prefix}{name}", text)
    return text.replace("FROM flux_samples s", f"FROM {samples_table} s")


MINUTES_CHANGED_BY_LATE_FILES_SQL = ("WITH early_samples AS (SELECT * FROM flux_samples "
                                     "WHERE file_path IN (SELECT file_path FROM archive_files "
                                     "WHERE modified_at < TIMESTAMP '2022-07-01 00:00:00')),"
                                     + clean_series_ctes("b_", "early_samples") + ","
                                     + clean_series_ctes("a_", "flux_samples") + r"""
SELECT coalesce(b.time, a.time) AS time, b.flux_log AS flux_log_before, a.flux_log AS flux_log_after
FROM b_clean_flux b FULL JOIN a_clean_flux a ON a.time = b.time
WHERE b.time IS NULL OR a.time IS NULL
   OR abs(a.flux_log - b.flux_log) > 1e-9 * greatest(abs(a.flux_log), abs(b.flux_log))""")
