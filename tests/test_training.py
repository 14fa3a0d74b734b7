"""Rolling features, event alignment and labels on series made up for the test."""

import datetime as dt

import pytest

from helioframe.functions.time import US_PER_HOUR, US_PER_MINUTE
from helioframe.operators.labels import align_events, forward_max
from helioframe.operators.rolling import rolling_features
from helioframe.plans.training import episodes

T0 = dt.datetime(2021, 6, 1, 0, 0)
BUCKETS = [24 * US_PER_HOUR, 3 * US_PER_HOUR, 4 * US_PER_HOUR + 7 * US_PER_MINUTE]


def _m(i, seconds=0):
    return T0 + dt.timedelta(minutes=i, seconds=seconds)


def _series(spark, points, key=None):
    return spark.createDataFrame([(key, _m(i), float(v)) for i, v in points],
                                 "k string, time timestamp_ntz, flux_log double")


@pytest.mark.parametrize("method", ["grouped", "window"])
@pytest.mark.parametrize("bucket", BUCKETS)
def test_rolling_rule(spark, bucket, method):
    s = _series(spark, [(0, 1), (1, 3), (15, 5), (40, 7)])
    got = {r["time"]: r for r in rolling_features(s, bucket_us=bucket, method=method).collect()}
    assert got[_m(0)]["flux_log_mean_15min"] == 1 and got[_m(0)]["flux_log_std_15min"] is None
    assert got[_m(1)]["flux_log_mean_15min"] == 2
    assert got[_m(1)]["flux_log_std_15min"] == pytest.approx(1.414214, rel=1e-6)
    assert got[_m(15)]["flux_log_mean_15min"] == 4
    assert got[_m(40)]["flux_log_std_15min"] is None
    assert got[_m(40)]["flux_log_mean_60min"] == 4


@pytest.mark.parametrize("method", ["grouped", "window"])
def test_rolling_constant_series_has_zero_deviation(spark, method):
    s = _series(spark, [(i, -6.25) for i in range(300)])
    rows = rolling_features(s, bucket_us=3 * US_PER_HOUR, method=method).collect()
    assert all(r["flux_log_std_180min"] == 0 for r in rows if r["time"] != T0)


def _cat(spark, events):
    return spark.createDataFrame([(T0 + dt.timedelta(minutes=m), c) for m, c in events],
                                 "datetime timestamp_ntz, class string")


CASES = [
    ([(100, "M1")], list(range(200)), {100: 3, 101: 3}, (41, 101, 3)),
    ([(100.5, "M1")], list(range(200)), {101: 3}, (42, 101, 3)),
    ([(100.2, "X1"), (100.7, "C1")], list(range(200)), {101: 2}, (42, 101, 2)),
    ([(-1000, "X1")], list(range(200)), {0: 4}, (0, 0, 4)),
    ([(60, "X1")], [i for i in range(200) if not 50 <= i < 150], {150: 4}, (150, 150, 4)),
    ([(500, "X1")], list(range(200)), {}, None),
]


@pytest.mark.parametrize("method", ["marks", "window"])
@pytest.mark.parametrize("bucket", BUCKETS)
@pytest.mark.parametrize("events,timeline,aligned,label", CASES)
def test_alignment_and_label(spark, bucket, events, timeline, aligned, label, method):
    tl = spark.createDataFrame([(_m(i),) for i in timeline], "time timestamp_ntz")
    out = align_events(tl, _cat(spark, events), bucket_us=bucket)
    lab = forward_max(out, "aligned", [60], ["label"], bucket_us=bucket, method=method).collect()
    got = {r["time"]: (r["aligned"], r["label"]) for r in lab}
    for i in timeline:
        a, lb = got[_m(i)]
        assert a == aligned.get(i, 0), (i, a)
        if label is None:
            assert lb == 0
        else:
            lo, hi, v = label
            assert lb == (v if lo <= i <= hi else 0), (i, lb)


@pytest.mark.parametrize("bucket", BUCKETS)
def test_alignment_per_series(spark, bucket):
    a = spark.createDataFrame([("a", _m(i)) for i in range(0, 200)], "k string, time timestamp_ntz")
    b = spark.createDataFrame([("b", _m(i)) for i in range(150, 200)], "k string, time timestamp_ntz")
    out = align_events(a.unionByName(b), _cat(spark, [(100, "M1")]), keys=["k"], bucket_us=bucket)
    got = {(r["k"], r["time"]): r["aligned"] for r in out.collect()}
    assert got[("a", _m(100))] == 3 and got[("a", _m(101))] == 3
    assert got[("b", _m(150))] == 3 and got[("b", _m(151))] == 0


def test_episodes_cross_buckets(spark):
    labels = [(i, 0) for i in range(0, 10)] + [(i, 2) for i in range(10, 300)] + [(300, 0)]
    labels += [(302, 1)]
    table = spark.createDataFrame([(_m(i), lb) for i, lb in labels], "time timestamp_ntz, label bigint")
    got = sorted((r["start_time"], r["end_time"], r["minutes"], r["max_label"], r["first_label"])
                 for r in episodes(table, bucket_us=US_PER_HOUR).collect())
    assert got == [(_m(10), _m(299), 290, 2, 2), (_m(302), _m(302), 1, 1, 1)]
