"""Catalogue merge and event-service rules, on rows made up for the test."""

import datetime as dt
import os

import pytest

from helioframe.operators.catalogue import dedup_by_priority, union_sources
from helioframe.plans.catalogue import service_events
from helioframe.sources import hek

T = dt.datetime


def _reports(spark, rows):
    return spark.createDataFrame(rows, "file_path string, line_no bigint, datetime timestamp_ntz, class string")


def _service(spark, rows):
    return spark.createDataFrame(rows, "row_no bigint, datetime timestamp_ntz, class string")


def test_priority_rules(spark):
    reports = _reports(spark, [
        ("/r/b_2015.txt", 0, T(2015, 1, 1, 1, 10), "C"),
        ("/r/b_2015.txt", 1, T(2015, 1, 1, 2, 0), "M1.0"),
        ("/r/b_2015.txt", 2, T(2015, 1, 1, 3, 0), "A1"),
        ("/r/b_2015.txt", 3, T(2015, 1, 1, 4, 0), "C1"),
        ("/r/b_2015.txt", 4, T(2015, 1, 1, 6, 0), "B2"),
        ("/r/a_2015.txt", 9, T(2015, 1, 1, 6, 0), "B3"),
    ])
    service = _service(spark, [
        (0, T(2015, 1, 1, 1, 10), "M1.0"), (1, T(2015, 1, 1, 2, 0), "M9.9"),
        (2, T(2015, 1, 1, 3, 0), "B5"), (3, T(2015, 1, 1, 4, 0, 30), "C1"),
        (4, T(2015, 1, 1, 5, 0), "m1"), (5, T(2015, 1, 1, 7, 0), "X2"), (6, T(2015, 1, 1, 7, 0), "X3"),
    ])
    got = {r["datetime"]: r["class"] for r in dedup_by_priority(union_sources(reports, service)).collect()}
    assert got == {
        T(2015, 1, 1, 1, 10): "M1.0", T(2015, 1, 1, 2, 0): "M1.0", T(2015, 1, 1, 3, 0): "A1",
        T(2015, 1, 1, 4, 0): "C1", T(2015, 1, 1, 4, 0, 30): "C1", T(2015, 1, 1, 5, 0): "m1",
        T(2015, 1, 1, 6, 0): "B3", T(2015, 1, 1, 7, 0): "X2",
    }


HEK_COLS = ("row_no bigint, event_starttime string, event_peaktime string, event_endtime string, "
            "fl_goescls string, ar_noaanum bigint, event_coord1 double, event_coord2 double, "
            "event_id string, event_type string, obs_instrument string, event_channel string, "
            "frm_name string")


def _hek(spark, rows):
    full = [(i, "2021-01-01T00:00:00", peak, "2021-01-01T01:00:00", cls, 0, 1.0, 2.0, f"id{i}", typ,
             "XRS", "1-8A", "m") for i, (peak, cls, typ) in enumerate(rows)]
    return spark.createDataFrame(full, HEK_COLS)


def test_fetch_selection(spark):
    df = _hek(spark, [("2021-05-01T00:00:00", "M1.0", "FL"), ("2021-05-01T00:00:00", "X2.0", "FL"),
                      ("2021-05-01T00:00:00", "C9.9", "FL"), ("2021-05-01T00:00:00", "X10.0", "FL"),
                      ("2021-05-01T00:00:00", "M5.0", "AR"), (None, "M5.0", "FL"),
                      ("2017-12-31T23:59:59", "M5.0", "FL"), ("2021-05-01T25:00:00", "M5.0", "FL")])
    got = hek.select_flare_events(df, start_year=2018, until=dt.date(2022, 1, 1), min_class="M1.0")
    assert sorted(r["row_no"] for r in got.collect()) == [0, 1, 3]
    # Classes compare as text, so X10.0 sorts below X2.0.
    high = hek.select_flare_events(df, start_year=2018, until=dt.date(2022, 1, 1), min_class="X2.0")
    assert sorted(r["row_no"] for r in high.collect()) == [1]
    out = hek.fetch_flare_events(df, today="2022-01-01")
    assert list(out.columns) == list(hek.EXPECTED_COLUMNS)


def test_conform_adds_missing_and_drops_extra(spark):
    df = spark.createDataFrame([("2021-01-01T00:00:00", "X1", "extra")],
                               "event_peaktime string, fl_goescls string, junk string")
    out = hek.conform_schema(df)
    assert list(out.columns) == list(hek.EXPECTED_COLUMNS)
    row = out.collect()[0]
    assert row["event_peaktime"] == "2021-01-01T00:00:00" and row["event_id"] is None


def test_scan_missing_column_and_malformed(spark):
    df = spark.createDataFrame([(0, "X1")], "row_no bigint, fl_goescls string")
    assert hek.scan_hek_csv(df).count() == 0
    bad = spark.createDataFrame([(0, "2021-13-01 00:00", "X1")],
                                "row_no bigint, event_peaktime string, fl_goescls string")
    with pytest.raises(Exception):
        hek.scan_hek_csv(bad).collect()


def test_csv_round_trip(spark, scratch):
    df = _hek(spark, [("2021-05-01T00:00:00", "M1.0", "FL"), ("2021-05-02T00:00:00", "", "FL"),
                      ("2021-05-03T00:00:00", None, "FL")])
    sel = hek.select_flare_events(df, until=dt.date(2022, 1, 1), min_class="")
    path = os.path.join(scratch, "events.csv")
    hek.write_event_csv(sel, path)
    back = hek.read_event_csv(spark, path)
    rows = [(r["event_peaktime"], r["fl_goescls"]) for r in back.orderBy("row_no").collect()]
    assert rows == [("2021-05-01T00:00:00", "M1.0"), ("2021-05-02T00:00:00", "")]
    empty = hek.select_flare_events(df, until=dt.date(2000, 1, 1))
    hek.write_event_csv(empty, path)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv"))
    assert text.strip().split(",")[0] == "event_starttime"


def test_validation_reasons(spark):
    df = _hek(spark, [("2021-05-01T00:00:00", "M1.0", "FL"), ("2021-05-01T00:00:00", "M1.0", "AR"),
                      ("2021-05-01T00:00:00", None, "FL"), ("2021-05-01T00:00:00", "m1", "FL"),
                      (None, "M1.0", "FL"), ("2021-05-01 00:00", "M1.0", "FL")])
    # Make row 6 an exact copy of row 0 (same eleven columns, another row_no).
    copy = df.filter("row_no = 0").withColumn("row_no", df["row_no"] + 6)
    got = {r["row_no"]: r["reason"] for r in hek.hek_validation(df.unionByName(copy)).collect()}
    assert got == {1: "not_flare", 2: "no_class", 3: "bad_class", 4: "no_peak", 5: "bad_peak",
                   6: "repeat"}


def test_events_count_whatever_the_run_date(spark):
    df = _hek(spark, [("2021-05-01T00:00:00", "M1.0", "FL"), ("2999-05-01T00:00:00", "M1.0", "FL")])
    assert sorted(r["row_no"] for r in service_events(df).collect()) == [0, 1]
    assert hek.fetch_flare_events(df).count() == 1
    assert hek.fetch_flare_events(df, end_year=2020).count() == 0


def test_times_are_strict(spark):
    df = _hek(spark, [("2021-05-01T00:00:59", "M1.0", "FL"), ("2021-05-01T00:00:60", "M1.0", "FL"),
                      ("2021-05-01T00:00:00\n", "M1.0", "FL")])
    assert [r["row_no"] for r in hek.select_flare_events(df).collect()] == [0]
    reasons = {r["row_no"]: r["reason"] for r in hek.hek_validation(df).collect()}
    assert reasons == {1: "bad_peak", 2: "bad_peak"}


def test_csv_keeps_every_value(spark, scratch):
    """Spaces, quotes, separators and line breaks, made up for the test, come back unchanged."""
    classes = ["M1.0 ", " M1.0", 'M"1"', "M\\", "M,1", "M\n1", 'M\\"', "\"M", "M\t"]
    df = _hek(spark, [("2021-05-01T00:00:00", c, "FL") for c in classes])
    path = os.path.join(scratch, "odd-events.csv")
    hek.write_event_csv(hek.select_flare_events(df, min_class=""), path)
    back = hek.read_event_csv(spark, path).orderBy("row_no")
    assert [r["fl_goescls"] for r in back.collect()] == classes
