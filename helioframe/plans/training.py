"""Training-table jobs: rolling features, event alignment, forward labels and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import US_PER_MINUTE, month_start, to_micros, whole_seconds_between
from ..operators.buckets import DEFAULT_BUCKET_US, bucket_expr
from ..session import materialize
from ..operators.labels import align_events as _align, forward_max, strongest_ahead
from ..operators.rolling import DEFAULT_WINDOWS_MIN, feature_columns, rolling_features as _rolling
from ..operators.training import training_rows
from .catalogue import (CLASS_RANK_SQL, COMBINED_CATALOGUE_CTE, REPORT_EVENTS_CTE,
                        SERVICE_EVENTS_CTE, catalogue_inputs, merge_catalogue, merged_catalogue,
                        scan_noaa_reports_yymmdd)
from .flux import (CLEAN_FLUX_CTE, FIRST_PER_TIME_CTE, MEASURE_CTE, PLATFORM_SERIES_CTE,
                   clean_flux, clean_flux_by_platform)

TRAINING_COLUMNS = ["time", "flux_log", *feature_columns()]
LABEL_HORIZON_MIN = 60
HORIZON_VARIANTS_MIN = (15, 30, 60, 120, 180)


def kept_rows(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Series rows with all rolling features; rows alone in their 15-minute frame drop."""
    feats = _rolling(series, keys=keys)
    return feats.dropna(subset=feature_columns())


def build_training_table(series: DataFrame, catalogue: DataFrame, keys: Sequence[str] = (),
                         horizon_min: int = LABEL_HORIZON_MIN,
                         bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Features of the kept rows plus ``label``: the strongest aligned rank ahead."""
    rows = training_rows(series, catalogue, keys, horizon_min, bucket_us=bucket_us)
    return rows.select(*keys, *TRAINING_COLUMNS, "label")


def rolling_features(spark: SparkSession, root: str) -> DataFrame:
    return _rolling(clean_flux(spark, root))


def timeline_aligned(spark: SparkSession, root: str) -> DataFrame:
    kept = materialize(kept_rows(clean_flux(spark, root)).select("time"))
    return _align(kept, materialize(merged_catalogue(spark, root)))


def align_events(spark: SparkSession, root: str) -> DataFrame:
    return timeline_aligned(spark, root).select("time", "aligned")


def forward_max_label(spark: SparkSession, root: str) -> DataFrame:
    aligned = timeline_aligned(spark, root).select("time", "aligned")
    return forward_max(aligned, "aligned", [LABEL_HORIZON_MIN], ["label"]).select("time", "label")


def forward_label_after_now(spark: SparkSession, root: str) -> DataFrame:
    """Labels over ``[t, t + 60 min)`` and, strictly ahead, over ``(t, t + 60 min]``."""
    aligned = timeline_aligned(spark, root).select("time", "aligned")
    with_label = forward_max(aligned, "aligned", [LABEL_HORIZON_MIN], ["label"])
    ahead = forward_max(with_label, "aligned", [LABEL_HORIZON_MIN], ["label_ahead"],
                        include_current=False)
    return ahead.select("time", "label", "label_ahead")


def label_horizon_variants(spark: SparkSession, root: str) -> DataFrame:
    aligned = timeline_aligned(spark, root).select("time", "aligned")
    names = [f"label_{h}min" for h in HORIZON_VARIANTS_MIN]
    return forward_max(aligned, "aligned", HORIZON_VARIANTS_MIN, names).select("time", *names)


def features_labels(spark: SparkSession, root: str) -> DataFrame:
    """The training table over the merged series and the merged catalogue."""
    return build_training_table(clean_flux(spark, root), merged_catalogue(spark, root))


def features_labels_by_platform(spark: SparkSession, root: str) -> DataFrame:
    return build_training_table(clean_flux_by_platform(spark, root),
                                merged_catalogue(spark, root), keys=["platform"])


def label_changes_from_report_dates(spark: SparkSession, root: str) -> DataFrame:
    """Minutes whose label changes if the long layout's dates are read as calendar dates."""
    kept = materialize(kept_rows(clean_flux(spark, root)).select("time"))
    reports, service = catalogue_inputs(spark, root)
    catalogues = {"label": reports, "label_calendar": scan_noaa_reports_yymmdd(spark, root)}
    labelled = kept
    for name, events in catalogues.items():
        aligned = _align(kept, materialize(merge_catalogue(events, service)))
        labelled = strongest_ahead(labelled, aligned.filter("aligned > 0"), "aligned",
                                   [LABEL_HORIZON_MIN], [name])
    return labelled.filter("label <> label_calendar")


def event_alignment_delay(spark: SparkSession, root: str) -> DataFrame:
    """First timeline row each catalogue event marks, and its delay from the event."""
    cat = merged_catalogue(spark, root)
    marked = (timeline_aligned(spark, root).filter(F.col("aligned_from").isNotNull())
              .groupBy(F.col("aligned_from").alias("datetime"))
              .agg(F.min("time").alias("marked_time")))
    out = cat.join(marked, "datetime", "left")
    return out.select("datetime", "class", "marked_time",
                      whole_seconds_between("datetime", "marked_time").alias("delay_seconds"))


def flare_peak_flux(spark: SparkSession, root: str, half_window_min: int = 30) -> DataFrame:
    """Highest log flux within ``half_window_min`` of each catalogue event's peak time."""
    cat = merged_catalogue(spark, root)
    series = clean_flux(spark, root)
    half = half_window_min * US_PER_MINUTE
    # Each event is copied to the minutes of its window; the window holds at most
    # 2 * half_window_min + 1 minutes, so this is an equi-join on the minute.
    lo = F.ceil((to_micros("datetime") - F.lit(half)) / F.lit(US_PER_MINUTE)).cast("long")
    hi = F.floor((to_micros("datetime") + F.lit(half)) / F.lit(US_PER_MINUTE)).cast("long")
    probes = cat.select("datetime", F.explode(F.sequence(lo, hi)).alias("_m"))
    s = series.select((to_micros("time") / F.lit(US_PER_MINUTE)).cast("long").alias("_m"),
                      "time", "flux_log")
    hits = probes.join(s, "_m")
    agg = hits.groupBy("datetime").agg(
        F.count(F.lit(1)).alias("minutes"), F.max("flux_log").alias("peak_log"),
        F.min_by("time", F.struct((-F.col("flux_log")).alias("v"), F.col("time")))
        .alias("peak_time"))
    out = cat.join(agg, "datetime", "left")
    return out.select("datetime", "class",
                      F.coalesce("minutes", F.lit(0)).cast("long").alias("minutes"),
                      "peak_log", "peak_time")


def label_counts_by_month(spark: SparkSession, root: str) -> DataFrame:
    table = features_labels(spark, root)
    counts = table.groupBy(month_start("time").alias("month"), "label").agg(
        F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("month"))
    return counts.select("month", "label", "rows", (F.col("rows") / total).alias("share"))


def episodes(table: DataFrame, keys: Sequence[str] = (), bucket_us: int = DEFAULT_BUCKET_US,
             step_us: int = US_PER_MINUTE) -> DataFrame:
    """Maximal runs of rows with label >= 1, each row one step after the previous one."""
    from ..operators.buckets import carry_last

    keys = list(keys)
    pos = materialize(table.filter(F.col("label") >= 1).withColumn("_t", to_micros("time")))
    prev = pos.select(*keys, (F.col("_t") + F.lit(step_us)).alias("_t")).withColumn(
        "_has_prev", F.lit(True))
    flagged = pos.join(prev, [*keys, "_t"], "left")
    starts = flagged.withColumn("_start", F.when(F.col("_has_prev").isNull(), F.col("_t")))
    starts = starts.withColumn("_b", bucket_expr("_t", bucket_us))
    runs = carry_last(starts, keys, "_b", ["_t"], F.col("_start"), "_run")
    first = F.min_by("label", "_t")
    return (runs.groupBy(*keys, "_run").agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"),
        F.count(F.lit(1)).alias("minutes"), F.max("label").alias("max_label"),
        first.alias("first_label"))
        .select(*keys, "start_time", "end_time", "minutes", "max_label", "first_label"))


def flare_episodes(spark: SparkSession, root: str) -> DataFrame:
    return episodes(features_labels(spark, root))


def partitioned_training_rows(table: DataFrame) -> DataFrame:
    return table.withColumns({"year": F.year("time").cast("int"),
                              "month": F.month("time").cast("int")})


def export_training_table_partitioned(spark: SparkSession, root: str,
                                      target: str | None = None) -> DataFrame:
    """Training rows with year and month; written partitioned when ``target`` is given."""
    from ..sources.sinks import write_parquet

    rows = partitioned_training_rows(features_labels(spark, root))
    if target is None:
        return rows
    write_parquet(rows, target, partition_by=("year", "month"))
    return spark.read.parquet(target).select(*rows.columns)


def write_platform_table(table: DataFrame, target: str) -> None:
    """Replace the folder ``target`` with ``table``, partitioned by platform, year and month.

    Folder names can't tell an empty platform from a missing one, so files keep the platform too, as
    ``platform_text``.
    """
    from ..sources.sinks import write_parquet

    rows = partitioned_training_rows(table).withColumn("platform_text", F.col("platform"))
    write_parquet(rows, target, partition_by=("platform", "year", "month"))


def read_platform_table(spark: SparkSession, target: str, platform: str | None = None) -> DataFrame:
    """The rows of :func:`write_platform_table`, of one platform if given.

    Platforms are read as text, whatever they look like, and only the chosen one's folders are read.
    """
    columns = "platform string, time timestamp_ntz, flux_log double, " + "".join(
        f"{c} double, " for c in feature_columns()) + "label bigint, year int, month int"
    rows = spark.read.schema(columns + ", platform_text string").parquet(target)
    if platform is not None:
        folder = None if platform in ("", "__HIVE_DEFAULT_PARTITION__") else platform
        rows = rows.filter(F.col("platform").eqNullSafe(F.lit(folder))
                           & (F.col("platform_text") == platform))
    names = [c for c in rows.columns if c not in ("platform", "platform_text", "year", "month")]
    return rows.select(F.col("platform_text").alias("platform"), *names, "year", "month")


def training_table_by_platform_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """The per-platform training table, written to a fresh folder and read back."""
    from .workspace import run_folder

    target = run_folder(spark, "platform-training")
    write_platform_table(features_labels_by_platform(spark, root), target)
    return read_platform_table(spark, target)


# Reference SQL (DuckDB): the flux and catalogue fragments followed by the training stage.


def _frame(minutes: int) -> str:
    return (f"OVER (ORDER BY time RANGE BETWEEN INTERVAL ({minutes * 60_000_000 - 1}) "
            "MICROSECOND PRECEDING AND CURRENT ROW)")


_FEATURES = ",\n".join(
    f"    avg(flux_log) {_frame(w)} AS flux_log_mean_{w}min,\n"
    f"    stddev_samp(flux_log) {_frame(w)} AS flux_log_std_{w}min"
    for w in DEFAULT_WINDOWS_MIN)

TRAINING_CTE = f"""
rolled AS (
  SELECT time, flux_log,
{_FEATURES}
  FROM clean_flux
),
kept AS (
  SELECT * FROM rolled WHERE flux_log_std_15min IS NOT NULL
),
aligned AS (
  SELECT k.*,
    CASE WHEN c.datetime IS NOT NULL
              AND (lag(k.time) OVER (ORDER BY k.time) IS NULL
                   OR c.datetime >= lag(k.time) OVER (ORDER BY k.time))
         THEN CASE substr(c.class, 1, 1) WHEN 'X' THEN 4 WHEN 'M' THEN 3 WHEN 'C' THEN 2
                                         WHEN 'B' THEN 1 WHEN 'A' THEN 1 ELSE 0 END
         ELSE 0 END AS aligned
  FROM kept k ASOF LEFT JOIN catalogue c ON k.time >= c.datetime
),
labelled AS (
  SELECT *, max(aligned) OVER (ORDER BY time RANGE BETWEEN CURRENT ROW AND
                               INTERVAL ({LABEL_HORIZON_MIN * 60_000_000 - 1}) MICROSECOND FOLLOWING)
            AS label
  FROM aligned
)"""

_ALL_CTES = ("WITH" + MEASURE_CTE + "," + FIRST_PER_TIME_CTE + "," + CLEAN_FLUX_CTE + ","
             + REPORT_EVENTS_CTE + "," + SERVICE_EVENTS_CTE + "," + COMBINED_CATALOGUE_CTE + ","
             + TRAINING_CTE)

ROLLING_FEATURES_SQL = _ALL_CTES + "\nSELECT * FROM rolled"
ALIGN_EVENTS_SQL = _ALL_CTES + "\nSELECT time, aligned FROM aligned"
FORWARD_MAX_LABEL_SQL = _ALL_CTES + "\nSELECT time, label FROM labelled"
FEATURES_LABELS_SQL = (_ALL_CTES + "\nSELECT time, flux_log, "
                       + ", ".join(feature_columns()) + ", label FROM labelled")


def _forward_sql(minutes: int, include_current: bool = True) -> str:
    if include_current:
        return (f"coalesce(max(aligned) OVER (ORDER BY time RANGE BETWEEN CURRENT ROW AND "
                f"INTERVAL ({minutes * 60_000_000 - 1}) MICROSECOND FOLLOWING), 0)")
    return (f"coalesce(max(aligned) OVER (ORDER BY time RANGE BETWEEN INTERVAL 1 MICROSECOND "
            f"FOLLOWING AND INTERVAL ({minutes * 60_000_000}) MICROSECOND FOLLOWING), 0)")


FORWARD_LABEL_AFTER_NOW_SQL = (_ALL_CTES + "\nSELECT time, label, " + _forward_sql(60, False)
                               + " AS label_ahead FROM labelled")
LABEL_HORIZON_VARIANTS_SQL = (_ALL_CTES + "\nSELECT time, " + ", ".join(
    f"{_forward_sql(h)} AS label_{h}min" for h in HORIZON_VARIANTS_MIN) + " FROM aligned")

EVENT_ALIGNMENT_DELAY_SQL = _ALL_CTES + r""",
marks AS (
  SELECT k.time, c.datetime AS src FROM (
    SELECT time, lag(time) OVER (ORDER BY time) AS p FROM kept) k
  ASOF LEFT JOIN catalogue c ON k.time >= c.datetime
  WHERE c.datetime IS NOT NULL AND (k.p IS NULL OR c.datetime >= k.p)
),
first_marks AS (SELECT src AS datetime, min(time) AS marked_time FROM marks GROUP BY 1)
SELECT c.datetime, c.class, f.marked_time,
       CAST(floor(epoch_us(f.marked_time - c.datetime) / 1000000) AS BIGINT) AS delay_seconds
FROM catalogue c LEFT JOIN first_marks f USING (datetime)"""

FLARE_PEAK_FLUX_SQL = _ALL_CTES + r""",
hits AS (
  SELECT c.datetime, f.time, f.flux_log FROM catalogue c JOIN clean_flux f
    ON f.time BETWEEN c.datetime - INTERVAL 30 MINUTE AND c.datetime + INTERVAL 30 MINUTE
),
agg AS (
  SELECT datetime, count(*) AS minutes, max(flux_log) AS peak_log,
         arg_min(time, (-flux_log, time)) AS peak_time
  FROM hits GROUP BY 1
)
SELECT c.datetime, c.class, coalesce(a.minutes, 0) AS minutes, a.peak_log, a.peak_time
FROM catalogue c LEFT JOIN agg a USING (datetime)"""

LABEL_COUNTS_BY_MONTH_SQL = _ALL_CTES + r"""
SELECT month, label, rows, rows / sum(rows) OVER (PARTITION BY month) AS share FROM (
  SELECT CAST(date_trunc('month', time) AS DATE) AS month, label, count(*) AS rows
  FROM labelled GROUP BY 1, 2)"""

FLARE_EPISODES_SQL = _ALL_CTES + r""",
pos AS (
  SELECT time, label,
         CASE WHEN lag(time) OVER (ORDER BY time) = time - INTERVAL 1 MINUTE THEN 0 ELSE 1 END AS st
  FROM labelled WHERE label >= 1
),
runs AS (SELECT *, sum(st) OVER (ORDER BY time ROWS UNBOUNDED PRECEDING) AS run FROM pos)
SELECT min(time) AS start_time, max(time) AS end_time, count(*) AS minutes,
       max(label) AS max_label, arg_min(label, time) AS first_label
FROM runs GROUP BY run"""

EXPORT_TRAINING_TABLE_PARTITIONED_SQL = (_ALL_CTES + "\nSELECT time, flux_log, "
                                         + ", ".join(feature_columns()) + ", label, "
                                         "CAST(year(time) AS INTEGER) AS year, "
                                         "CAST(month(time) AS INTEGER) AS month FROM labelled")


def _pframe(minutes: int) -> str:
    return (f"OVER (PARTITION BY platform ORDER BY time RANGE BETWEEN INTERVAL "
            f"({minutes * 60_000_000 - 1}) MICROSECOND PRECEDING AND CURRENT ROW)")


_PFEATURES = ",\n".join(
    f"    avg(flux_log) {_pframe(w)} AS flux_log_mean_{w}min,\n"
    f"    stddev_samp(flux_log) {_pframe(w)} AS flux_log_std_{w}min"
    for w in DEFAULT_WINDOWS_MIN)

FEATURES_LABELS_BY_PLATFORM_SQL = (
    "WITH" + MEASURE_CTE + "," + PLATFORM_SERIES_CTE + "," + REPORT_EVENTS_CTE + ","
    + SERVICE_EVENTS_CTE + "," + COMBINED_CATALOGUE_CTE + f""",
p_rolled AS (
  SELECT platform, time, flux_log,
{_PFEATURES}
  FROM platform_series
),
p_kept AS (SELECT * FROM p_rolled WHERE flux_log_std_15min IS NOT NULL),
p_prev AS (SELECT *, lag(time) OVER (PARTITION BY platform ORDER BY time) AS p FROM p_kept),
p_aligned AS (
  SELECT k.*, CASE WHEN c.datetime IS NOT NULL AND (k.p IS NULL OR c.datetime >= k.p)
              THEN {CLASS_RANK_SQL.format(c="c.class")} ELSE 0 END AS aligned
  FROM p_prev k ASOF LEFT JOIN catalogue c ON k.time >= c.datetime
)
SELECT platform, time, flux_log, {", ".join(feature_columns())},
       max(aligned) OVER (PARTITION BY platform ORDER BY time RANGE BETWEEN CURRENT ROW AND
                          INTERVAL ({LABEL_HORIZON_MIN * 60_000_000 - 1}) MICROSECOND FOLLOWING)
         AS label
FROM p_aligned""")

STAGE_COUNTS_SQL = _ALL_CTES + r"""
SELECT 'report_events' AS stage, count(*) AS n FROM report_events
UNION ALL SELECT 'hek_events', count(*) FROM service_events
UNION ALL SELECT 'combined', (SELECT count(*) FROM report_events) + (SELECT count(*) FROM service_events)
UNION ALL SELECT 'deduplicated', count(*) FROM catalogue
UNION ALL SELECT 'flux_minutes', count(*) FROM clean_flux
UNION ALL SELECT 'training_rows', count(*) FROM labelled
UNION ALL SELECT 'hek_year_' || substr(event_peaktime, 1, 4), count(*) FROM hek_events
  WHERE event_type = 'FL' AND fl_goescls IS NOT NULL AND fl_goescls >= 'A0.1'
    AND regexp_full_match(event_peaktime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(event_peaktime, '%Y-%m-%dT%H:%M:%S') >= TIMESTAMP '2018-01-01 00:00:00'
    AND try_strptime(event_peaktime, '%Y-%m-%dT%H:%M:%S') < CAST(current_date AS TIMESTAMP)
  GROUP BY 1"""


def export_training_table_partitioned_run(spark: SparkSession, root: str) -> DataFrame:
    """Write the partitioned training table into a fresh run folder and read it back."""
    from .workspace import run_folder

    return export_training_table_partitioned(spark, root, run_folder(spark, "training-export"))
