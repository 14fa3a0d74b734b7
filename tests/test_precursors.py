"""Flare history, onset, event spans and the per-platform export, on rows made up for the test."""

import datetime as dt
import os

import pytest

from helioframe.functions.time import US_PER_HOUR, minute_start, to_micros
from helioframe.operators.catalogue import dedup_by_priority, union_sources
from helioframe.operators.rolling import feature_columns
from helioframe.plans import catalogue as cat_jobs
from helioframe.plans.precursors import history_features, onset_features
from helioframe.plans.training import read_platform_table, write_platform_table
from helioframe.sources.reports import report_event_spans

T0 = dt.datetime(2021, 6, 1)
RANK = {"X": 4, "M": 3, "C": 2, "B": 1, "A": 1}


def _at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def _events(spark, events):
    return spark.createDataFrame([(_at(m), c) for m, c in events], "datetime timestamp_ntz, class string")


def test_minute_start_rounds_down_on_both_sides_of_the_epoch(spark):
    times = [dt.datetime(1969, 12, 31, 23, 58, 59, 999999), dt.datetime(1969, 12, 31, 23, 59),
             dt.datetime(1970, 1, 1), dt.datetime(2021, 3, 28, 2, 30, 59, 500000)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    rows = df.select(minute_start("t").alias("m"), to_micros("t").alias("us")).collect()
    assert [r["m"] for r in rows] == [r["us"] // 60_000_000 * 60_000_000 for r in rows]


@pytest.mark.parametrize("bucket", [24 * US_PER_HOUR, 5 * US_PER_HOUR])
def test_history_counts_events_of_the_window(spark, bucket):
    events = [(-9000, "X1"), (-3, "C1"), (0, "M2.0"), (30.5, "b1"), (700, "B1"), (2000, "X9"), (2001, "A1")]
    minutes = [0, 1, 31, 699, 700, 1437, 1439, 1440, 1441, 1999, 2000, 2001, 3439, 3440, 3441, 9000]
    timeline = spark.createDataFrame([(_at(m),) for m in minutes], "time timestamp_ntz")
    got = {r["time"]: tuple(r)[1:] for r in history_features(
        timeline, _events(spark, events), bucket_us=bucket).collect()}
    for m in minutes:
        recent = [RANK.get(c[0], 0) for t, c in events if m - 1440 < t <= m]
        strong = [t for t, c in events if t <= m and RANK.get(c[0], 0) >= 3]
        assert got[_at(m)] == (len(recent), max(recent, default=0), int(m - max(strong))), m


def test_history_without_events_is_zero(spark):
    timeline = spark.createDataFrame([(T0,)], "time timestamp_ntz")
    assert history_features(timeline, _events(spark, [])).collect()[0][1:] == (0, 0, None)


def test_onset_uses_whole_minutes_before_the_event(spark):
    series = spark.createDataFrame(
        [(_at(m), -7 + 0.02 * m if m < 40 else -5.1) for m in range(80) if m != 12],
        "time timestamp_ntz, flux_log double")
    events = _events(spark, [(20, "C1"), (30.5, "M1"), (60, "C2"), (1, "B1"), (500, "X1")])
    got = {r["datetime"]: (r["minutes"], r["rise_rate"]) for r in onset_features(events, series).collect()}
    assert got[_at(20)] == (14, pytest.approx(0.02))
    assert got[_at(30.5)] == (14, pytest.approx(0.02))
    assert got[_at(60)] == (15, 0.0)
    assert got[_at(1)] == (1, None)
    assert got[_at(500)] == (0, None)


def test_event_spans_cross_midnight_and_survive_the_merge(spark):
    lines = [("31777210101  2350 0020 0005 N10E10 C12 G15 1", 1), ("21 001 1200 1210 M1 G15", 2),
             ("31777210101  //// 0020 0300 N10E10 C12 G15 1", 3)]
    df = spark.createDataFrame([("/a/goes-xrs-report_2021.txt", n, t) for t, n in lines],
                               "file_path string, line_no long, line string")
    spans = report_event_spans(df)
    got = {r["line_no"]: (r["datetime"], r["start_time"], r["end_time"]) for r in spans.collect()}
    day = dt.datetime(got[1][0].year, got[1][0].month, got[1][0].day)
    assert got[1] == (day + dt.timedelta(minutes=5), day - dt.timedelta(minutes=10),
                      day + dt.timedelta(minutes=20))
    assert got[3][1] is None and got[3][2] == day + dt.timedelta(days=1, minutes=20)
    assert got[2][2] is None and got[2][1] == dt.datetime(2021, 1, 1, 12)
    service = spark.createDataFrame([(1, got[1][0], "X1", None, got[1][0])], "row_no long, datetime "
                                    "timestamp_ntz, class string, start_time timestamp_ntz, end_time timestamp_ntz")
    span = ("start_time", "end_time")
    merged = dedup_by_priority(union_sources(spans, service, span), span)
    kept = {r["datetime"]: r for r in merged.collect()}[got[1][0]]
    assert (kept["class"], kept["start_time"], kept["end_time"]) == ("X1", None, got[1][0])


def test_end_times_keep_the_merged_catalogue(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = cat_jobs.catalogue_end_times(spark, root).collect()
    merged = cat_jobs.merged_catalogue(spark, root).collect()
    assert sorted(r[:2] for r in rows) == sorted(tuple(r) for r in merged)


def test_platform_export_keeps_odd_names_and_drops_old_folders(spark, scratch):
    names = ["007", "7", "A", "a", " b ", "", None, "x/y=z%", "__HIVE_DEFAULT_PARTITION__"]
    zeros = [f"0D AS {c}" for c in feature_columns()]

    def table(platforms):
        rows = spark.createDataFrame([(p, T0) for p in platforms], "platform string, time timestamp_ntz")
        return rows.selectExpr("*", "-6D AS flux_log", *zeros, "1L AS label")

    target = os.path.join(scratch, "platforms")
    write_platform_table(table(names), target)
    back = read_platform_table(spark, target)
    assert sorted(r["platform"] or repr(r["platform"]) for r in back.collect()) == sorted(
        n or repr(n) for n in names)
    assert (back.first()["year"], back.first()["month"]) == (2021, 6)
    for name in names:
        if name is not None:
            assert [r["platform"] for r in read_platform_table(spark, target, name).collect()] == [name]
    write_platform_table(table(["A"]), target)
    assert [r["platform"] for r in read_platform_table(spark, target).collect()] == ["A"]
