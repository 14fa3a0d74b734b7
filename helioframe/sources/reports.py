"""Yearly flare-report text: file selection, line parsing and rejected lines.

A report line holds whitespace-separated tokens in one of two layouts: a long layout whose
first token packs a station code, a two-digit year and a date, and a short layout
``YY DDD start peak class sat``. The year always comes from the file name. Parsing is pure
column expressions, so lines of all files are parsed in parallel with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.flare import first_class_token
from ..functions.text import (base_name, first_four_digits, has_excluded_part, parse_integer,
                              tokenize_line, trim_line)

# Substrings of a lowercased path that mark a report file the merge must not read.
EXCLUDED_PARTS = ("input-ytd", "seldads", "modified")

# Prefix (lowercased base name) of the yearly report files that are fetched.
REPORT_PREFIX = "goes-xrs-report_"

# Reasons a considered line yields no event, in the order they are tested.
REJECT_REASONS = ("no_year", "not_data", "few_tokens", "bad_date", "bad_time", "no_class")

MIN_TOKENS = 6
DATE_MODES = ("doy", "yymmdd")


def is_report_text(path: Column | str) -> Column:
    """A '.txt' path (case-sensitive) without an excluded substring."""
    p = F.col(path) if isinstance(path, str) else path
    return p.endswith(".txt") & ~has_excluded_part(p, EXCLUDED_PARTS)


def report_year(path: Column | str) -> Column:
    return first_four_digits(base_name(path))


def select_report_files(archive_files: DataFrame) -> DataFrame:
    """Yearly report files that are both fetched and merged, with their file-name year."""
    name = base_name("file_path")
    keep = (F.lower(name).startswith(REPORT_PREFIX) & name.endswith(".txt")
            & ~has_excluded_part("file_path", EXCLUDED_PARTS))
    return (archive_files.filter(keep)
            .select("file_path", report_year("file_path").alias("year")))


def _date_doy(year: Column, t0: Column, t1: Column) -> Column:
    """Event date under the day-of-year rule, or null when the date tokens fail."""
    long_token = F.length(t0) >= 7
    yy_ok = parse_integer(F.substring(t0, 6, 2)).isNotNull()
    day = F.when(long_token, F.when(yy_ok, parse_integer(F.substring(t0, 8, 3))))
    day = day.otherwise(F.when(parse_integer(t0).isNotNull(), parse_integer(t1)))
    jan1 = F.make_date(year, F.lit(1), F.lit(1))
    # Lambdas, because a column that is used twice is computed twice.
    # Days far outside any representable year cannot form a date.
    dates = F.transform(F.array(day), lambda d: F.when(
        d.between(-4_000_000, 4_000_000), F.date_add(jan1, (d - 1).cast("int"))))
    return F.get(F.transform(dates, lambda date: F.when(
        (year >= 1) & (F.year(date) >= 1) & (F.year(date) <= 9999), date)), F.lit(0))


def _date_yymmdd(year: Column, t0: Column, t1: Column) -> Column:
    """Event date reading the calendar month and day of long-layout tokens."""
    long_token = F.length(t0) >= 7
    digits2 = r"^[0-9]{2}$"
    mm, dd = F.substring(t0, 8, 2), F.substring(t0, 10, 2)
    ok = ((F.length(t0) >= 11) & F.substring(t0, 6, 2).rlike(digits2)
          & mm.rlike(digits2) & dd.rlike(digits2))
    stamp = F.try_make_timestamp_ntz(year, mm.cast("int"), dd.cast("int"),
                                     F.lit(0), F.lit(0), F.lit(0))
    long_date = F.when(ok & (year >= 1), stamp.cast("date"))
    return F.when(long_token, long_date).otherwise(_date_doy(year, t0, t1))


def _clock_minutes(token: Column) -> Column:
    """Minutes since midnight of an ``HHMM`` token, or null."""
    hour, minute = parse_integer(F.substring(token, 1, 2)), parse_integer(F.substring(token, 3, 2))
    return F.when(hour.between(0, 23) & minute.between(0, 59), (hour * 60 + minute).cast("int"))


def annotate_report_lines(lines: DataFrame, date_mode: str = "doy") -> DataFrame:
    """Parse every line, adding ``considered``, ``datetime``, ``class``, ``reason`` and, in minutes
    since midnight, ``start_clock`` and ``end_clock`` (the short layout has no end).

    ``considered`` marks lines of '.txt' files without an excluded substring. ``reason`` is
    null for lines that yield an event and otherwise names the first rule they fail. The
    trimmed line and its tokens are computed once in their own projection, so the regular
    expressions run once per line.
    """
    if date_mode not in DATE_MODES:
        raise ValueError(f"date_mode must be one of {DATE_MODES}, got {date_mode!r}")
    stage1 = lines.select(
        "file_path", "line_no",
        is_report_text("file_path").alias("considered"),
        report_year("file_path").alias("year"),
        trim_line("line").alias("_s"))
    stage2 = stage1.withColumn("_tok", tokenize_line("_s"))
    t0, t1, t2, t3 = (F.get("_tok", k) for k in range(4))
    year = F.col("year")
    date = (_date_doy if date_mode == "doy" else _date_yymmdd)(year, t0, t1)
    parsed = F.struct(
        F.size("_tok").alias("_n"),
        date.alias("_date"),
        _clock_minutes(t3).alias("_peak"),
        _clock_minutes(F.when(F.length(t0) >= 7, t1).otherwise(t2)).alias("start_clock"),
        _clock_minutes(F.when(F.length(t0) >= 7, t2)).alias("end_clock"),
        first_class_token("_tok", 4).alias("_cls"))
    # Unpacked from an array, so that Spark doesn't copy all of this into every later filter.
    stage3 = stage2.select("file_path", "line_no", "considered", "year", "_s", F.inline(F.array(parsed)))
    cls = F.col("_cls")
    stamp = F.timestamp_add("MINUTE", F.col("_peak"), F.col("_date").cast("timestamp_ntz"))
    reason = (F.when(year.isNull(), "no_year")
              .when(~F.substring("_s", 1, 1).isin(*"123456789"), "not_data")
              .when(F.col("_n") < MIN_TOKENS, "few_tokens")
              .when(F.col("_date").isNull(), "bad_date")
              .when(F.col("_peak").isNull(), "bad_time")
              .when(cls.isNull(), "no_class"))
    stage4 = stage3.withColumn("reason", reason)
    return stage4.select(
        "file_path", "line_no", "considered", "year",
        F.when(F.col("reason").isNull(), stamp).alias("datetime"),
        F.when(F.col("reason").isNull(), cls).alias("class"),
        "reason", "start_clock", "end_clock")


def scan_noaa_reports(lines: DataFrame, date_mode: str = "doy") -> DataFrame:
    """Flare events of the report lines: file_path, line_no, datetime, class."""
    parsed = annotate_report_lines(lines, date_mode)
    return (parsed.filter(F.col("considered") & F.col("reason").isNull())
            .select("file_path", "line_no", "datetime", "class"))


def report_event_spans(lines: DataFrame) -> DataFrame:
    """Flare events of the report lines with ``start_time`` and ``end_time``.

    Lines hold clock times only. The start is the latest such time at or before the peak and the
    end the earliest at or after it, so either may lie on a neighbouring day.
    """
    parsed = annotate_report_lines(lines).filter(F.col("considered") & F.col("reason").isNull())
    peak = F.hour("datetime") * 60 + F.minute("datetime")
    before = F.pmod(peak - F.col("start_clock"), F.lit(1440))
    after = F.pmod(F.col("end_clock") - peak, F.lit(1440))
    return parsed.select("file_path", "line_no", "datetime", "class",
                         F.timestamp_add("MINUTE", -before, F.col("datetime")).alias("start_time"),
                         F.timestamp_add("MINUTE", after, F.col("datetime")).alias("end_time"))


def noaa_line_rejects(lines: DataFrame) -> DataFrame:
    """Considered lines that yield no event, with the first reason they fail."""
    parsed = annotate_report_lines(lines)
    return (parsed.filter(F.col("considered") & F.col("reason").isNotNull())
            .select("file_path", "line_no", "reason"))


def report_file_summary(lines: DataFrame) -> DataFrame:
    """Per report file: lines, whether it is read, year, events and rejected lines."""
    parsed = annotate_report_lines(lines)
    read = F.col("considered") & F.col("year").isNotNull()
    return (parsed.groupBy("file_path")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.bool_and(read).alias("read"),
                 F.first("year").alias("year"),
                 F.count(F.when(read & F.col("reason").isNull(), 1)).alias("events"),
                 F.count(F.when(F.col("considered") & F.col("reason").isNotNull(), 1))
                 .alias("rejected")))


def quarantine_report_lines(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Write the considered lines that yield no event, with their reason and text, to
    ``quarantine_path``; return the parsed events."""
    from .sinks import quarantine

    parsed = annotate_report_lines(lines).filter(F.col("considered"))
    rejected = parsed.filter(F.col("reason").isNotNull()).select("file_path", "line_no", "reason")
    quarantine(rejected.join(lines.dropDuplicates(["file_path", "line_no"]),
                             ["file_path", "line_no"]), "reason", quarantine_path)
    return parsed.filter(F.col("reason").isNull()).select("file_path", "line_no", "datetime", "class")


def read_report_files(spark, paths: str | list[str]) -> DataFrame:
    """Read raw report text files into ``file_path, line_no, line`` rows.

    Each yearly file is small, so it is read whole (one row per file, files spread over
    tasks) and split on universal newlines (\\r\\n, \\r or \\n), numbering lines from 0. A
    final newline does not start an extra empty line.
    """
    files = (spark.read.text(paths, wholetext=True, recursiveFileLookup=True)
             .select(F.col("_metadata.file_path").alias("file_path"), F.col("value"))
             .filter(F.length("value") > 0))
    body = F.regexp_replace("value", r"(\r\n|\r|\n)\z", "")
    lines = files.select("file_path", F.posexplode(F.split(body, r"\r\n|\r|\n")).alias("line_no", "line"))
    return lines.select(F.regexp_replace("file_path", "^file:", "").alias("file_path"),
                        F.col("line_no").cast("long"), "line")
