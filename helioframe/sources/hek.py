"""Event-service flare rows: selection, conforming, CSV round trip, scan and validation.

The event service returns one row per reported event with times as
``YYYY-MM-DDTHH:MM:SS`` text. The fetch step keeps flares of a year range above a minimum
class and writes them as a CSV with eleven fixed columns; the catalogue merge reads that CSV
back as ``(datetime, class)`` events.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType)

from ..functions.flare import CLASS_PATTERN
from ..functions.time import parse_iso_seconds

# The eleven columns of the written event CSV, in order, with their types.
EXPECTED_SCHEMA = StructType([
    StructField("event_starttime", StringType()),
    StructField("event_peaktime", StringType()),
    StructField("event_endtime", StringType()),
    StructField("fl_goescls", StringType()),
    StructField("ar_noaanum", LongType()),
    StructField("event_coord1", DoubleType()),
    StructField("event_coord2", DoubleType()),
    StructField("event_id", StringType()),
    StructField("event_type", StringType()),
    StructField("obs_instrument", StringType()),
    StructField("event_channel", StringType()),
])
EXPECTED_COLUMNS = tuple(f.name for f in EXPECTED_SCHEMA.fields)

# Marker a CSV read gives quoted empty fields, so they stay distinct from nulls.
_EMPTY_MARK = "\u0000"

# Quotes are doubled inside quoted values; white space is part of a value.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
              "ignoreTrailingWhiteSpace": False}

DEFAULT_START_YEAR = 2018
DEFAULT_MIN_CLASS = "A0.1"

# Reasons an event-service row is unfit for the catalogue, in the order they are tested.
VALIDATION_REASONS = ("not_flare", "no_class", "bad_class", "no_peak", "bad_peak",
                      "bad_start", "bad_end", "repeat")


def conform_schema(df: DataFrame, schema: StructType = EXPECTED_SCHEMA,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep the expected columns in order, add missing ones as null and drop the rest.

    Columns named in ``keep`` are carried after the expected ones when present.
    """
    present = set(df.columns)
    cols = [(F.col(f.name).cast(f.dataType) if f.name in present
             else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields]
    cols += [F.col(c) for c in keep if c in present]
    return df.select(*cols)


def fetch_end(today: _dt.date | str | None = None, end_year: int | None = None) -> _dt.date:
    """The day before which events are fetched: the run date, or the end of ``end_year`` if that
    is earlier."""
    if isinstance(today, str):
        today = _dt.date.fromisoformat(today)
    today = today or _dt.date.today()
    return today if end_year is None else min(today, _dt.date(end_year + 1, 1, 1))


def select_flare_events(hek: DataFrame, start_year: int = DEFAULT_START_YEAR,
                        until: _dt.date | None = None,
                        min_class: str = DEFAULT_MIN_CLASS) -> DataFrame:
    """Flare rows of the time range above ``min_class``, conformed, keeping ``row_no``.

    The time range runs from 1 January of ``start_year`` to midnight of ``until`` (exclusive), or
    has no end; the class test compares text in binary order, as the event service does.
    """
    start = _dt.datetime(start_year, 1, 1)
    peak = parse_iso_seconds(F.col("event_peaktime"))
    lo = F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")
    keep = ((F.col("event_type") == "FL") & F.col("fl_goescls").isNotNull()
            & (F.col("fl_goescls") >= F.lit(min_class)) & (peak >= lo))
    if until is not None:
        keep &= peak < F.lit(f"{until.isoformat()} 00:00:00").cast("timestamp_ntz")
    return conform_schema(hek.filter(F.coalesce(keep, F.lit(False))), keep=("row_no",))


def fetch_flare_events(hek: DataFrame, start_year: int = DEFAULT_START_YEAR,
                       today: _dt.date | str | None = None,
                       min_class: str = DEFAULT_MIN_CLASS, end_year: int | None = None) -> DataFrame:
    """The eleven expected columns of the flare rows from ``start_year`` through ``end_year``, up
    to the run date."""
    selected = select_flare_events(hek, start_year, fetch_end(today, end_year), min_class)
    return selected.select(*EXPECTED_COLUMNS)


def write_event_csv(selected: DataFrame, path: str) -> None:
    """Write selected rows as one CSV file with a header, in row order, overwriting ``path``.

    The event list is small (thousands of flares a year), so a single task sorts and writes it.
    Nulls are written empty and empty strings quoted, and outer spaces, quotes, backslashes and line
    breaks are kept, so reading the file back restores every value.
    """
    ordered = selected.orderBy("row_no") if "row_no" in selected.columns else selected
    (ordered.select(*EXPECTED_COLUMNS).coalesce(1).write.mode("overwrite").options(**CSV_FORMAT)
     .option("emptyValue", '""').csv(path))


def read_event_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the event CSV by header name, as text, with ``row_no`` in file order.

    Columns that the file lacks are absent from the result. The file is a single part, so the
    scan order (file, then offset) is the row order.
    """
    raw = (spark.read.options(**CSV_FORMAT).option("inferSchema", False).option("multiLine", True)
           .option("enforceSchema", False).option("emptyValue", _EMPTY_MARK).csv(path))
    # Quoted empty fields come back as the marker (unquoted ones as null); restore them.
    restored = raw.select(*[F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c)
                            for c in raw.columns])
    return restored.withColumn("row_no", F.monotonically_increasing_id())


def scan_hek_csv(events: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Catalogue events ``(row_no, datetime, class)`` of the event rows, and ``extra`` columns.

    A table lacking ``event_peaktime`` or ``fl_goescls`` gives an empty result; a malformed
    non-null peak time is an error.
    """
    if "event_peaktime" not in events.columns or "fl_goescls" not in events.columns:
        return events.sparkSession.createDataFrame(
            [], "row_no bigint, datetime timestamp_ntz, class string")
    text = F.col("event_peaktime")
    parsed = parse_iso_seconds(text)
    checked = F.when(text.isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("malformed event_peaktime: "), text)).cast("timestamp_ntz"))
    return (events.select(F.col("row_no").cast("long").alias("row_no"),
                          checked.alias("datetime"),
                          F.col("fl_goescls").cast("string").alias("class"),
                          *[value.alias(name) for name, value in (extra or {}).items()])
            .filter(F.col("datetime").isNotNull() & F.col("class").isNotNull()))


def _valid_iso(c: Column) -> Column:
    return parse_iso_seconds(c).isNotNull()


def annotate_hek_rows(hek: DataFrame) -> DataFrame:
    """Every event row with the first validation problem it has, or null.

    Repeats are found by grouping identical rows (nulls equal) with a partial aggregate of the
    lowest ``row_no``, so a group of many copies is reduced map-side rather than sent to one
    task, then joined back null-safely.
    """
    conformed = conform_schema(hek, keep=("row_no",))
    firsts = (conformed.groupBy(*EXPECTED_COLUMNS)
              .agg(F.min("row_no").alias("_first_row_no"))
              .select(*[F.col(c).alias(f"_k_{c}") for c in EXPECTED_COLUMNS], "_first_row_no"))
    cond = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in EXPECTED_COLUMNS]
    joined = conformed.join(firsts, cond, "left").select(*conformed.columns, "_first_row_no")
    cls, peak = F.col("fl_goescls"), F.col("event_peaktime")
    reason = (F.when(~F.coalesce(F.col("event_type") == "FL", F.lit(False)), "not_flare")
              .when(cls.isNull(), "no_class")
              .when(~cls.rlike(CLASS_PATTERN), "bad_class")
              .when(peak.isNull(), "no_peak")
              .when(~_valid_iso(peak), "bad_peak")
              .when(~F.coalesce(_valid_iso(F.col("event_starttime")), F.lit(False)), "bad_start")
              .when(~F.coalesce(_valid_iso(F.col("event_endtime")), F.lit(False)), "bad_end")
              .when(F.col("row_no") > F.col("_first_row_no"), "repeat"))
    return joined.withColumn("reason", reason).drop("_first_row_no")


def hek_validation(hek: DataFrame) -> DataFrame:
    """Quarantined event rows: ``row_no`` and the first reason that applies."""
    return (annotate_hek_rows(hek).filter(F.col("reason").isNotNull())
            .select("row_no", "reason"))


def hek_valid_rows(hek: DataFrame) -> DataFrame:
    """Event rows without a problem, unchanged."""
    ids = annotate_hek_rows(hek).filter(F.col("reason").isNull()).select("row_no")
    return hek.join(ids, "row_no", "left_semi")


def hek_repeated_events(hek: DataFrame) -> DataFrame:
    """Event ids returned more than once, with their count, agreement and first row."""
    row = F.struct(*[F.col(c) for c in EXPECTED_COLUMNS])
    conformed = conform_schema(hek, keep=("row_no",))
    return (conformed.groupBy("event_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.min(row).alias("lo"), F.max(row).alias("hi"),
                 F.min("row_no").alias("first_row_no"))
            .filter(F.col("n_rows") >= 2)
            .select("event_id", "n_rows", F.col("lo").eqNullSafe(F.col("hi")).alias("identical"),
                    "first_row_no"))


def quarantine_hek_rows(hek: DataFrame, quarantine_path: str) -> DataFrame:
    """Write unfit event rows with their reason to ``quarantine_path`` and return the others
    unchanged."""
    from .sinks import quarantine

    annotated = annotate_hek_rows(hek)
    quarantine(annotated.select("row_no", "reason"), "reason", quarantine_path)
    return hek_valid_rows(hek)
