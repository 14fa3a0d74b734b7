"""Flux cleaning rules on small series made up for the test, at several bucket widths."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helioframe.functions.time import US_PER_HOUR, US_PER_MINUTE
from helioframe.operators.series import dedup_keep_first, fill_gaps, log_series, minute_bins

T0 = dt.datetime(2021, 3, 1, 23, 50)
BUCKETS = [24 * US_PER_HOUR, 7 * US_PER_MINUTE, 12 * US_PER_MINUTE]


def _samples(spark, rows, key=None):
    """rows: (minute offset or timedelta, flux, file_path, row_no)."""
    out = []
    for off, v, path, row in rows:
        t = T0 + (off if isinstance(off, dt.timedelta) else dt.timedelta(minutes=off))
        out.append((key, path, row, t, v))
    return spark.createDataFrame(out, "k string, file_path string, row_no bigint, "
                                      "time timestamp_ntz, flux double")


def _clean(df, bucket, keys=()):
    bins = minute_bins(df, keys)
    return {(r["k"] if keys else None, r["time"]): r["flux"] for r in
            fill_gaps(bins, keys, bucket_us=bucket)
            .select(*keys, F.timestamp_add("MICROSECOND", "bin_us",
                                           F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
                    .alias("time"), "flux").collect()}


def _m(i):
    return T0 + dt.timedelta(minutes=i)


@pytest.mark.parametrize("bucket", BUCKETS)
def test_dedup_and_mean(spark, bucket):
    df = _samples(spark, [(0, None, "/a", 0), (0, 2.0, "/a", 5), (dt.timedelta(seconds=61), 3.0, "/a", 1),
                          (dt.timedelta(seconds=119), 5.0, "/b", 0), (2, 7.0, "/b", 1), (2, 9.0, "/a", 2)])
    got = _clean(df, bucket)
    assert got[(None, _m(1))] == 4.0
    assert got[(None, _m(2))] == 9.0
    # Minute 0's only time keeps its first (null) sample, so the bin is filled from minute 1.
    assert got[(None, _m(0))] == 4.0


def test_dedup_keep_first_prefers_first_file(spark):
    df = _samples(spark, [(0, None, "/a", 3), (0, 1.0, "/b", 0), (1, 2.0, "/b", 0)])
    rows = {r["time"]: (r["flux"], r["file_path"]) for r in dedup_keep_first(df).collect()}
    assert rows[_m(0)] == (None, "/a")


@pytest.mark.parametrize("bucket", BUCKETS)
def test_gap_of_ten_closes(spark, bucket):
    got = _clean(_samples(spark, [(0, 0.0, "/a", 0), (11, 11.0, "/a", 1)]), bucket)
    assert [got[(None, _m(i))] for i in range(12)] == pytest.approx([float(i) for i in range(12)])


@pytest.mark.parametrize("bucket", BUCKETS)
def test_gap_of_twelve_keeps_middle(spark, bucket):
    got = _clean(_samples(spark, [(0, 0.0, "/a", 0), (13, 13.0, "/a", 1)]), bucket)
    assert (None, _m(6)) not in got and (None, _m(7)) not in got
    for i in list(range(1, 6)) + list(range(8, 13)):
        assert got[(None, _m(i))] == pytest.approx(float(i))


@pytest.mark.parametrize("bucket", BUCKETS)
def test_edges_copy_nearest(spark, bucket):
    got = _clean(_samples(spark, [(0, None, "/a", 0), (7, 4.0, "/a", 1), (14, None, "/a", 2)]), bucket)
    assert sorted(t for _, t in got) == [_m(i) for i in range(2, 13)]
    assert set(got.values()) == {4.0}


@pytest.mark.parametrize("bucket", BUCKETS)
def test_long_outage_fills_ends_on_far_line(spark, bucket):
    got = _clean(_samples(spark, [(0, 0.0, "/a", 0), (200, 200.0, "/a", 1)]), bucket)
    assert len(got) == 12
    assert got[(None, _m(5))] == pytest.approx(5.0) and got[(None, _m(195))] == pytest.approx(195.0)


def test_log_clip(spark):
    df = _samples(spark, [(0, 1e-6, "/a", 0), (1, 0.0, "/a", 1), (2, -1.0, "/a", 2),
                          (3, -9999.0, "/a", 3)])
    bins = minute_bins(df)
    out = {r["time"]: r["flux_log"] for r in log_series(fill_gaps(bins)).collect()}
    assert out[_m(0)] == pytest.approx(-6.0)
    assert out[_m(1)] == out[_m(2)] == out[_m(3)] == -10.0


@pytest.mark.parametrize("bucket", BUCKETS)
def test_two_series_never_mix(spark, bucket):
    a = _samples(spark, [(0, 0.0, "/a", 0), (11, 11.0, "/a", 1)], key="a")
    b = _samples(spark, [(5, 100.0, "/b", 0)], key="b")
    got = _clean(a.unionByName(b), bucket, keys=("k",))
    assert sorted(t for k, t in got if k == "b") == [_m(5)]
    assert got[("a", _m(5))] == pytest.approx(5.0)
