"""Flare catalogue jobs: report parsing, event-service scan, merge and catalogue reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.flare import class_letter, class_rank
from ..functions.time import (US_PER_MINUTE, month_start, parse_iso_seconds, to_micros,
                              whole_seconds_between)
from ..operators.catalogue import dedup_by_priority, priority, union_sources
from ..sources import hek as hek_src
from ..sources import reports as rep
from ..sources.sensors import select_observations as _select_observations
from ..sources.tables import read_table


def scan_noaa_reports(spark: SparkSession, root: str) -> DataFrame:
    """Flare events parsed from the yearly report lines (day-of-year dates)."""
    return rep.scan_noaa_reports(read_table(spark, root, "report_lines"))


def scan_noaa_reports_yymmdd(spark: SparkSession, root: str) -> DataFrame:
    """Flare events parsed from report lines, reading long-layout dates as YYMMDD."""
    return rep.scan_noaa_reports(read_table(spark, root, "report_lines"), date_mode="yymmdd")


def noaa_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    return rep.noaa_line_rejects(read_table(spark, root, "report_lines"))


def report_file_summary(spark: SparkSession, root: str) -> DataFrame:
    return rep.report_file_summary(read_table(spark, root, "report_lines"))


def select_report_files(spark: SparkSession, root: str) -> DataFrame:
    return rep.select_report_files(read_table(spark, root, "archive_files"))


def select_observations(spark: SparkSession, root: str, start: _dt.datetime | None = None,
                        end: _dt.datetime | None = None, instrument: str = "XRS") -> DataFrame:
    kwargs = {k: v for k, v in (("start", start), ("end", end)) if v is not None}
    return _select_observations(read_table(spark, root, "archive_files"),
                                instrument=instrument, **kwargs)


def fetch_flare_events(spark: SparkSession, root: str, start_year: int = 2018,
                       today: _dt.date | str | None = None,
                       min_class: str = "A0.1", end_year: int | None = None) -> DataFrame:
    return hek_src.fetch_flare_events(read_table(spark, root, "hek_events"), start_year, today,
                                      min_class, end_year)


def service_events(hek: DataFrame) -> DataFrame:
    """Catalogue events of the event service as the merge reads them. Rows count whatever the day
    on which the job runs."""
    return hek_src.scan_hek_csv(hek_src.select_flare_events(hek))


def scan_hek_csv(spark: SparkSession, root: str) -> DataFrame:
    return service_events(read_table(spark, root, "hek_events"))


def hek_validation(spark: SparkSession, root: str) -> DataFrame:
    return hek_src.hek_validation(read_table(spark, root, "hek_events"))


def hek_repeated_events(spark: SparkSession, root: str) -> DataFrame:
    return hek_src.hek_repeated_events(read_table(spark, root, "hek_events"))


def merge_catalogue(reports: DataFrame, service: DataFrame) -> DataFrame:
    """The merged catalogue ``datetime, class`` of parsed report and service events."""
    return dedup_by_priority(union_sources(reports, service))


def catalogue_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    lines = read_table(spark, root, "report_lines")
    hek = read_table(spark, root, "hek_events")
    return rep.scan_noaa_reports(lines), service_events(hek)


def merged_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """One event per exact peak time, keeping the highest-ranked class, in no order."""
    return merge_catalogue(*catalogue_inputs(spark, root))


def combine_catalogues(spark: SparkSession, root: str) -> DataFrame:
    """The merged catalogue in order of peak time."""
    return merged_catalogue(spark, root).orderBy("datetime")


def catalogue_end_times(spark: SparkSession, root: str) -> DataFrame:
    """The merged catalogue with the start and end of each kept event, as its own source has them."""
    span = ("start_time", "end_time")
    hek = hek_src.select_flare_events(read_table(spark, root, "hek_events"))
    service = hek_src.scan_hek_csv(hek, {c: parse_iso_seconds(F.col(f"event_{c.replace('_', '')}"))
                                         for c in span})
    reports = rep.report_event_spans(read_table(spark, root, "report_lines"))
    return dedup_by_priority(union_sources(reports, service, span), span)


def catalogue_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Peak times claimed by two or more events before the merge."""
    # Classes are counted per (datetime, class) first, so a peak time claimed by very many
    # events gathers one entry per distinct class; repeats are expanded in the output row.
    per_class = union_sources(*catalogue_inputs(spark, root)).groupBy("datetime", "class").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("source") == 1, 1)).alias("n_report"),
        F.count(F.when(F.col("source") == 2, 1)).alias("n_hek"), F.min(priority()).alias("first"))
    entry = F.struct("class", "n", class_rank("class").alias("rank"))
    grouped = per_class.groupBy("datetime").agg(
        F.sum("n").alias("n_events"), F.sum("n_report").alias("n_report"),
        F.sum("n_hek").alias("n_hek"), F.min_by(entry, "first").alias("kept"),
        F.sort_array(F.collect_list(entry)).alias("entries")).filter("n_events >= 2")
    classes = F.flatten(F.transform("entries", lambda e: F.array_repeat(e["class"], e["n"].cast("int"))))
    # The kept event holds the top rank; a tie means another event shares it.
    same = F.aggregate(F.filter("entries", lambda e: e["rank"] == F.col("kept.rank")),
                       F.lit(0).cast("long"), lambda total, e: total + e["n"])
    return grouped.select("datetime", "n_events", "n_report", "n_hek", classes.alias("classes"),
                          F.col("kept.class").alias("kept_class"), (same >= 2).alias("rank_tie"))


def flare_counts_by_month(spark: SparkSession, root: str) -> DataFrame:
    cat = merged_catalogue(spark, root)
    return (cat.groupBy(month_start("datetime").alias("month"), class_letter("class").alias("letter"))
            .agg(F.count(F.lit(1)).alias("n")))


def catalogue_source_agreement(spark: SparkSession, root: str) -> DataFrame:
    reports, service = catalogue_inputs(spark, root)
    r = reports.select("datetime").distinct().withColumn("in_r", F.lit(True))
    h = service.select("datetime").distinct().withColumn("in_h", F.lit(True))
    both = r.join(h, "datetime", "full")
    in_r, in_h = F.coalesce("in_r", F.lit(False)), F.coalesce("in_h", F.lit(False))
    return (both.groupBy(month_start("datetime").alias("month"))
            .agg(F.count(F.when(in_r & ~in_h, 1)).alias("report_only"),
                 F.count(F.when(in_h & ~in_r, 1)).alias("hek_only"),
                 F.count(F.when(in_r & in_h, 1)).alias("both")))


def _time_band_pairs(left: DataFrame, right: DataFrame, left_t: str, right_t: str,
                     window_us: int) -> DataFrame:
    """Candidate pairs with |right_t - left_t| <= window, joined on a band of buckets.

    Each left row is matched against the right rows of its own and neighbouring
    ``window``-wide buckets (an equi-join on the bucket index), then filtered exactly.
    """
    lb = F.floor(to_micros(left_t) / F.lit(window_us)).cast("long")
    l2 = left.withColumn("_lb", F.explode(F.array(lb - 1, lb, lb + 1)))
    r2 = right.withColumn("_lb", F.floor(to_micros(right_t) / F.lit(window_us)).cast("long"))
    pairs = l2.join(r2, "_lb").drop("_lb")
    diff = F.abs(to_micros(right_t) - to_micros(left_t))
    return pairs.filter(diff <= F.lit(window_us))


def near_duplicate_events(spark: SparkSession, root: str, window_min: float = 5) -> DataFrame:
    """Pairs of merged catalogue events within ``window_min`` minutes of each other."""
    window_us = int(window_min * US_PER_MINUTE)
    cat = merged_catalogue(spark, root)
    a = cat.select(F.col("datetime").alias("earlier_time"), F.col("class").alias("earlier_class"))
    b = cat.select(F.col("datetime").alias("later_time"), F.col("class").alias("later_class"))
    pairs = _time_band_pairs(a, b, "earlier_time", "later_time", window_us)
    pairs = pairs.filter(F.col("earlier_time") < F.col("later_time"))
    return pairs.select("earlier_time", "later_time", "earlier_class", "later_class",
                        whole_seconds_between("earlier_time", "later_time").alias("gap_seconds"))


def cross_match_report_hek(spark: SparkSession, root: str, window_min: float = 5) -> DataFrame:
    """Nearest event-service flare within the window for each report event.

    Distinct times are matched, of which a window holds a limited number, and report events then
    look up their time. Of service rows at one time the first counts.
    """
    window_us = int(window_min * US_PER_MINUTE)
    reports, service = catalogue_inputs(spark, root)
    r = reports.select("file_path", "line_no", F.col("datetime").alias("report_time"),
                       F.col("class").alias("report_class"))
    h = (service.groupBy(F.col("datetime").alias("hek_time"))
         .agg(F.min("row_no").alias("row_no"), F.min_by("class", "row_no").alias("hek_class")))
    pairs = _time_band_pairs(r.select("report_time").distinct(), h, "report_time", "hek_time",
                             window_us)
    dist = F.abs(to_micros("hek_time") - to_micros("report_time"))
    best = (pairs.groupBy("report_time")
            .agg(F.min_by(F.struct("row_no", "hek_time", "hek_class"),
                          F.struct(dist.alias("d"), F.col("hek_time")))
                 .alias("m")))
    out = r.join(best, "report_time", "left")
    offset = (to_micros("m.hek_time") - to_micros("report_time"))
    return out.select("file_path", "line_no", "report_time", "report_class",
                      F.col("m.row_no").alias("row_no"), F.col("m.hek_time").alias("hek_time"),
                      F.col("m.hek_class").alias("hek_class"),
                      (offset / F.lit(1_000_000)).cast("long").alias("offset_seconds"))


# Reference SQL (DuckDB) over views named after the raw tables. The fragments below are common
# table expressions that the statements compose.

_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_NWS = _WS.replace("[", "[^", 1)
_INT = r"[+-]?[0-9](_?[0-9])*"

REPORT_EVENTS_CTE = rf"""
rl_files AS (
  SELECT file_path, line_no, line,
         regexp_extract(regexp_extract(file_path, '[^/]*$'), '([0-9]{{4}})', 1) AS ytxt
  FROM report_lines
  WHERE suffix(file_path, '.txt')
    AND NOT (contains(lower(file_path), 'input-ytd') OR contains(lower(file_path), 'seldads')
             OR contains(lower(file_path), 'modified'))
),
rl_tok AS (
  SELECT file_path, line_no, CAST(ytxt AS INTEGER) AS y,
         regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g') AS s,
         regexp_extract_all(line, '{_NWS}+') AS t
  FROM rl_files WHERE ytxt <> ''
),
rl_parts AS (
  SELECT *, t[1] AS t0, t[2] AS t1, t[4] AS t3 FROM rl_tok
  WHERE regexp_matches(s, '^[1-9]') AND len(t) >= 6
),
rl_day AS (
  SELECT *,
    CASE WHEN length(t0) >= 7 THEN
           CASE WHEN regexp_full_match(substr(t0, 6, 2), '{_INT}')
                 AND regexp_full_match(substr(t0, 8, 3), '{_INT}')
                THEN CAST(replace(substr(t0, 8, 3), '_', '') AS BIGINT) END
         WHEN regexp_full_match(t0, '{_INT}') AND regexp_full_match(t1, '{_INT}')
           THEN CAST(replace(t1, '_', '') AS BIGINT) END AS d,
    CASE WHEN regexp_full_match(substr(t3, 1, 2), '{_INT}')
         THEN CAST(replace(substr(t3, 1, 2), '_', '') AS BIGINT) END AS hh,
    CASE WHEN regexp_full_match(substr(t3, 3, 2), '{_INT}')
         THEN CAST(replace(substr(t3, 3, 2), '_', '') AS BIGINT) END AS mi,
    list_filter(t[5:], lambda x: regexp_full_match(x, '[ABCMX][0-9]*\.?[0-9]*'))[1] AS cls
  FROM rl_parts
),
report_events AS (
  SELECT file_path, line_no,
         CAST(make_date(y, 1, 1) + CAST(d - 1 AS INTEGER) AS TIMESTAMP)
           + to_minutes(CAST(hh * 60 + mi AS BIGINT)) AS datetime,
         cls AS class
  FROM rl_day
  WHERE y >= 1 AND d IS NOT NULL AND abs(d) < 3000000 AND hh BETWEEN 0 AND 23
    AND mi BETWEEN 0 AND 59 AND cls IS NOT NULL
)"""

SERVICE_EVENTS_CTE = r"""
service_events AS (
  SELECT row_no, strptime(event_peaktime, '%Y-%m-%dT%H:%M:%S') AS datetime, fl_goescls AS class
  FROM hek_events
  WHERE event_type = 'FL' AND fl_goescls IS NOT NULL AND fl_goescls >= 'A0.1'
    AND regexp_full_match(event_peaktime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(event_peaktime, '%Y-%m-%dT%H:%M:%S') >= TIMESTAMP '2018-01-01 00:00:00'
)"""

COMBINED_CATALOGUE_CTE = r"""
ranked_events AS (
  SELECT datetime, class, 1 AS source, file_path, line_no AS seq FROM report_events
  UNION ALL
  SELECT datetime, class, 2 AS source, NULL AS file_path, row_no AS seq FROM service_events
),
catalogue AS (
  SELECT datetime, class FROM ranked_events
  QUALIFY row_number() OVER (
    PARTITION BY datetime
    ORDER BY CASE substr(class, 1, 1) WHEN 'X' THEN 4 WHEN 'M' THEN 3 WHEN 'C' THEN 2
                                      WHEN 'B' THEN 1 WHEN 'A' THEN 1 ELSE 0 END DESC,
             source, file_path, seq) = 1
)"""

SCAN_NOAA_REPORTS_SQL = ("WITH" + REPORT_EVENTS_CTE
                         + "\nSELECT file_path, line_no, datetime, class FROM report_events")
SCAN_HEK_CSV_SQL = "WITH" + SERVICE_EVENTS_CTE + "\nSELECT row_no, datetime, class FROM service_events"
COMBINED_CATALOGUE_SQL = ("WITH" + REPORT_EVENTS_CTE + "," + SERVICE_EVENTS_CTE + ","
                          + COMBINED_CATALOGUE_CTE + "\nSELECT datetime, class FROM catalogue")

CLASS_RANK_SQL = ("CASE substr({c}, 1, 1) WHEN 'X' THEN 4 WHEN 'M' THEN 3 WHEN 'C' THEN 2 "
             "WHEN 'B' THEN 1 WHEN 'A' THEN 1 ELSE 0 END")

SELECT_REPORT_FILES_SQL = r"""
SELECT file_path,
       CAST(NULLIF(regexp_extract(regexp_extract(file_path, '[^/]*$'), '([0-9]{4})', 1), '') AS INTEGER)
         AS year
FROM archive_files
WHERE starts_with(lower(regexp_extract(file_path, '[^/]*$')), 'goes-xrs-report_')
  AND suffix(regexp_extract(file_path, '[^/]*$'), '.txt')
  AND NOT (contains(lower(file_path), 'input-ytd') OR contains(lower(file_path), 'seldads')
           OR contains(lower(file_path), 'modified'))"""

FETCH_FLARE_EVENTS_SQL = r"""
SELECT event_starttime, event_peaktime, event_endtime, fl_goescls, ar_noaanum, event_coord1,
       event_coord2, event_id, event_type, obs_instrument, event_channel
FROM hek_events
WHERE event_type = 'FL' AND fl_goescls IS NOT NULL AND fl_goescls >= 'A0.1'
  AND regexp_full_match(event_peaktime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(event_peaktime, '%Y-%m-%dT%H:%M:%S') >= TIMESTAMP '2018-01-01 00:00:00'
  AND try_strptime(event_peaktime, '%Y-%m-%dT%H:%M:%S') < CAST(current_date AS TIMESTAMP)"""

HEK_REPEATED_EVENTS_SQL = r"""
SELECT event_id, count(*) AS n_rows,
       count(DISTINCT (event_starttime, event_peaktime, event_endtime, fl_goescls, ar_noaanum,
                       event_coord1, event_coord2, event_id, event_type, obs_instrument,
                       event_channel)) = 1 AS identical,
       min(row_no) AS first_row_no
FROM hek_events GROUP BY event_id HAVING count(*) >= 2"""

FLARE_COUNTS_BY_MONTH_SQL = ("WITH" + REPORT_EVENTS_CTE + "," + SERVICE_EVENTS_CTE + ","
                             + COMBINED_CATALOGUE_CTE + r"""
SELECT CAST(date_trunc('month', datetime) AS DATE) AS month,
       CASE WHEN substr(class, 1, 1) IN ('A', 'B', 'C', 'M', 'X') THEN substr(class, 1, 1)
            ELSE 'other' END AS letter,
       count(*) AS n
FROM catalogue GROUP BY 1, 2""")

CATALOGUE_SOURCE_AGREEMENT_SQL = ("WITH" + REPORT_EVENTS_CTE + "," + SERVICE_EVENTS_CTE + r""",
r AS (SELECT DISTINCT datetime FROM report_events),
h AS (SELECT DISTINCT datetime FROM service_events),
j AS (SELECT coalesce(r.datetime, h.datetime) AS datetime, r.datetime IS NOT NULL AS in_r,
             h.datetime IS NOT NULL AS in_h FROM r FULL JOIN h ON r.datetime = h.datetime)
SELECT CAST(date_trunc('month', datetime) AS DATE) AS month,
       count(*) FILTER (WHERE in_r AND NOT in_h) AS report_only,
       count(*) FILTER (WHERE in_h AND NOT in_r) AS hek_only,
       count(*) FILTER (WHERE in_r AND in_h) AS both
FROM j GROUP BY 1""")

NEAR_DUPLICATE_EVENTS_SQL = ("WITH" + REPORT_EVENTS_CTE + "," + SERVICE_EVENTS_CTE + ","
                             + COMBINED_CATALOGUE_CTE + r"""
SELECT a.datetime AS earlier_time, b.datetime AS later_time, a.class AS earlier_class,
       b.class AS later_class,
       CAST(floor(epoch_us(b.datetime - a.datetime) / 1000000) AS BIGINT) AS gap_seconds
FROM catalogue a JOIN catalogue b
  ON b.datetime > a.datetime AND b.datetime <= a.datetime + INTERVAL 5 MINUTE""")

CROSS_MATCH_REPORT_HEK_SQL = ("WITH" + REPORT_EVENTS_CTE + "," + SERVICE_EVENTS_CTE + r""",
pairs AS (
  SELECT r.file_path, r.line_no, h.row_no, h.datetime AS hek_time, h.class AS hek_class,
         abs(epoch_us(h.datetime) - epoch_us(r.datetime)) AS d
  FROM report_events r JOIN service_events h
    ON abs(epoch_us(h.datetime) - epoch_us(r.datetime)) <= 300000000
),
best AS (
  SELECT * FROM pairs
  QUALIFY row_number() OVER (PARTITION BY file_path, line_no ORDER BY d, hek_time, row_no) = 1
)
SELECT r.file_path, r.line_no, r.datetime AS report_time, r.class AS report_class, b.row_no,
       b.hek_time, b.hek_class,
       CAST(trunc((epoch_us(b.hek_time) - epoch_us(r.datetime)) / 1000000) AS BIGINT)
         AS offset_seconds
FROM report_events r LEFT JOIN best b USING (file_path, line_no)""")

CATALOGUE_CONFLICTS_SQL = ("WITH" + REPORT_EVENTS_CTE + "," + SERVICE_EVENTS_CTE + ","
                           + COMBINED_CATALOGUE_CTE + r""",
ev AS (SELECT *, """ + CLASS_RANK_SQL.format(c="class") + r""" AS rk FROM ranked_events),
g AS (
  SELECT datetime, count(*) AS n_events, count(*) FILTER (WHERE source = 1) AS n_report,
         count(*) FILTER (WHERE source = 2) AS n_hek, list_sort(list(class)) AS classes,
         max(rk) AS top
  FROM ev GROUP BY datetime HAVING count(*) >= 2
)
SELECT g.datetime, n_events, n_report, n_hek, classes, c.class AS kept_class,
       (SELECT count(*) FROM ev WHERE ev.datetime = g.datetime AND ev.rk = g.top) >= 2 AS rank_tie
FROM g JOIN catalogue c USING (datetime)""")

LINE_REASONS_CTE = r"""
lr_lines AS (
  SELECT file_path, line_no, line,
         suffix(file_path, '.txt')
           AND NOT (contains(lower(file_path), 'input-ytd') OR contains(lower(file_path), 'seldads')
                    OR contains(lower(file_path), 'modified')) AS considered,
         TRY_CAST(NULLIF(regexp_extract(regexp_extract(file_path, '[^/]*$'), '([0-9]{4})', 1), '')
                  AS INTEGER) AS y
  FROM report_lines
), lr_tok AS (
  SELECT *, regexp_replace(line, '^{ws}+|{ws}+$', '', 'g') AS s,
         regexp_extract_all(line, '{nws}+') AS t FROM lr_lines
), lr_parts AS (
  SELECT *, t[1] AS t0, t[2] AS t1, t[4] AS t3 FROM lr_tok
), lr_checks AS (
  SELECT *,
    CASE WHEN length(t0) >= 7 THEN
           CASE WHEN regexp_full_match(substr(t0, 6, 2), '{int}')
                 AND regexp_full_match(substr(t0, 8, 3), '{int}')
                THEN CAST(replace(substr(t0, 8, 3), '_', '') AS BIGINT) END
         WHEN regexp_full_match(t0, '{int}') AND regexp_full_match(t1, '{int}')
           THEN CAST(replace(t1, '_', '') AS BIGINT) END AS d,
    CASE WHEN regexp_full_match(substr(t3, 1, 2), '{int}')
         THEN CAST(replace(substr(t3, 1, 2), '_', '') AS BIGINT) END AS hh,
    CASE WHEN regexp_full_match(substr(t3, 3, 2), '{int}')
         THEN CAST(replace(substr(t3, 3, 2), '_', '') AS BIGINT) END AS mi,
    list_filter(t[5:], lambda x: regexp_full_match(x, '[ABCMX][0-9]*\.?[0-9]*'))[1] AS cls
  FROM lr_parts
), line_reasons AS (
  SELECT file_path, line_no, considered, y,
    CASE WHEN y IS NULL THEN 'no_year'
         WHEN NOT regexp_matches(s, '^[1-9]') THEN 'not_data'
         WHEN len(t) < 6 THEN 'few_tokens'
         WHEN y < 1 OR d IS NULL OR abs(d) >= 3000000 THEN 'bad_date'
         WHEN hh IS NULL OR mi IS NULL OR hh NOT BETWEEN 0 AND 23 OR mi NOT BETWEEN 0 AND 59
           THEN 'bad_time'
         WHEN cls IS NULL THEN 'no_class' END AS reason
  FROM lr_checks
)""".replace("{ws}", _WS).replace("{nws}", _NWS).replace("{int}", _INT)

NOAA_LINE_REJECTS_SQL = ("WITH" + LINE_REASONS_CTE
                         + "\nSELECT file_path, line_no, reason FROM line_reasons"
                         " WHERE considered AND reason IS NOT NULL")

REPORT_FILE_SUMMARY_SQL = "WITH" + LINE_REASONS_CTE + r"""
SELECT file_path, count(*) AS lines, bool_and(considered AND y IS NOT NULL) AS read,
       min(y) AS year,
       count(*) FILTER (WHERE considered AND y IS NOT NULL AND reason IS NULL) AS events,
       count(*) FILTER (WHERE considered AND reason IS NOT NULL) AS rejected
FROM line_reasons GROUP BY file_path"""

SCAN_NOAA_REPORTS_YYMMDD_SQL = ("WITH" + REPORT_EVENTS_CTE + r""",
yy_day AS (
  SELECT *,
    CASE WHEN length(t0) >= 7 THEN
           CASE WHEN length(t0) >= 11 AND regexp_full_match(substr(t0, 6, 2), '[0-9]{2}')
                 AND regexp_full_match(substr(t0, 8, 2), '[0-9]{2}')
                 AND regexp_full_match(substr(t0, 10, 2), '[0-9]{2}') AND y >= 1
                THEN CAST(try_strptime(printf('%04d-%s-%s', y, substr(t0, 8, 2), substr(t0, 10, 2)),
                                       '%Y-%m-%d') AS DATE) END
         WHEN d IS NOT NULL AND abs(d) < 3000000 AND y >= 1
           THEN make_date(y, 1, 1) + CAST(d - 1 AS INTEGER) END AS ev_date
  FROM rl_day
)
SELECT file_path, line_no,
       CAST(ev_date AS TIMESTAMP) + to_minutes(CAST(hh * 60 + mi AS BIGINT)) AS datetime,
       cls AS class
FROM yy_day
WHERE ev_date IS NOT NULL AND hh BETWEEN 0 AND 23 AND mi BETWEEN 0 AND 59 AND cls IS NOT NULL""")

HEK_VALIDATION_SQL = r"""
WITH marked AS (
  SELECT *, min(row_no) OVER (PARTITION BY event_starttime, event_peaktime, event_endtime,
                                           fl_goescls, ar_noaanum, event_coord1, event_coord2,
                                           event_id, event_type, obs_instrument, event_channel)
              AS first_row
  FROM hek_events
), reasons AS (
  SELECT row_no,
    CASE WHEN event_type IS DISTINCT FROM 'FL' THEN 'not_flare'
         WHEN fl_goescls IS NULL THEN 'no_class'
         WHEN NOT regexp_full_match(fl_goescls, '[ABCMX][0-9]*\.?[0-9]*') THEN 'bad_class'
         WHEN event_peaktime IS NULL THEN 'no_peak'
         WHEN NOT (regexp_full_match(event_peaktime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                   AND try_strptime(event_peaktime, '%Y-%m-%dT%H:%M:%S') IS NOT NULL) THEN 'bad_peak'
         WHEN NOT coalesce(regexp_full_match(event_starttime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                   AND try_strptime(event_starttime, '%Y-%m-%dT%H:%M:%S') IS NOT NULL, false) THEN 'bad_start'
         WHEN NOT coalesce(regexp_full_match(event_endtime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                   AND try_strptime(event_endtime, '%Y-%m-%dT%H:%M:%S') IS NOT NULL, false) THEN 'bad_end'
         WHEN row_no > first_row THEN 'repeat' END AS reason
  FROM marked
)
SELECT row_no, reason FROM reasons WHERE reason IS NOT NULL"""
