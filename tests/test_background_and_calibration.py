"""Long histories and calibration against direct computations, on series made up for the tests."""

import datetime as dt
import random
import statistics

import numpy as np
import pytest

from helioframe.functions.time import US_PER_HOUR
from helioframe.operators.agreement import daily_differences
from helioframe.operators.history import long_history, quiet_level
from helioframe.plans import calibration

START = dt.datetime(2022, 5, 1, 3)


def gappy(seed, minutes):
    rng = random.Random(seed)
    rows, m = {}, 0
    while m < minutes:
        rows[m] = round(rng.gauss(-6.5, 0.4), 3)
        m += 1 if rng.random() > 0.02 else rng.choice([3, 50, 400])
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(START + dt.timedelta(minutes=m), v) for m, v in rows.items()],
                                 "time timestamp_ntz, flux_log double")


@pytest.mark.parametrize("hours,buckets", [(1, 5), (2, 2), (24, 1)])
def test_long_history_equals_whole_frames(spark, hours, buckets):
    rows = gappy(hours, 1800)
    found = long_history(frame(spark, rows), buckets=buckets, bucket_us=hours * US_PER_HOUR).collect()
    assert len(found) == len(rows)
    for r in found:
        t = (r["time"] - START).total_seconds() // 60
        values = [v for m, v in rows.items() if t - 60 * hours * buckets < m <= t]
        assert r["minutes"] == len(values) and abs(r["mean"] - statistics.fmean(values)) < 1e-12
        assert (r["std"] is None) == (len(values) == 1)
        if r["std"] is not None:
            assert abs(r["std"] - statistics.stdev(values)) < 1e-9


def test_equal_values_have_no_deviation(spark):
    found = long_history(frame(spark, dict.fromkeys(range(3000), -6.1)), buckets=4, bucket_us=US_PER_HOUR)
    assert all((r["std"] or 0) < 1e-9 for r in found.collect())


def test_quiet_level_is_a_lower_quartile(spark):
    rows = gappy(9, 4000)
    found = quiet_level(frame(spark, rows)).collect()
    assert len(found) == len(rows)
    for r in random.Random(1).sample(found, 300):
        t = (r["time"] - START).total_seconds() // 60
        values = [v for m, v in rows.items() if t - 1440 < m <= t]
        assert r["minutes"] == len(values) and r["background"] in values
        assert sum(v < r["background"] for v in values) <= 0.26 * len(values)
        assert sum(v <= r["background"] for v in values) >= 0.24 * len(values)


def platforms(spark, held, noise=0.0):
    """Rows of platforms ``{name: (minutes, offset)}`` that all see one changing Sun."""
    rng = random.Random(4)
    rows = [(p, START + dt.timedelta(minutes=m), np.sin(m / 50) - 6 + offset + rng.gauss(0, noise))
            for p, (minutes, offset) in held.items() for m in minutes]
    return spark.createDataFrame([(p, t, float(v)) for p, t, v in rows],
                                 "platform string, time timestamp_ntz, flux_log double")


def test_planted_offsets_are_found(spark):
    series = platforms(spark, {"b": (range(0, 300), 0.3), "c": (range(200, 500), -0.1),
                               "d": (range(450, 700), 0.1), "a": (range(5000, 5100), 1.0),
                               "e": (range(5050, 5200), 0.0), "z": (range(9000, 9010), 2.0)})
    found = {r["platform"]: tuple(r)[1:] for r in calibration.platform_offsets(series).collect()}
    expected = {"b": ("b", 3, 100, 0.2), "c": ("b", 3, 150, -0.2), "d": ("b", 3, 50, 0.0),
                "a": ("a", 2, 50, 0.5), "e": ("a", 2, 50, -0.5), "z": ("z", 1, 0, 0.0)}
    assert found.keys() == expected.keys()
    for p, (*whole, offset) in expected.items():
        assert list(found[p][:3]) == whole and abs(found[p][3] - offset) < 1e-9
    merged = {(r["group_id"], r["time"]): r for r in calibration.on_common_scale(series).collect()}
    assert len(merged) == 700 + 200 + 10
    row = merged["b", START + dt.timedelta(minutes=250)]
    assert row["platforms"] == 2 and abs(row["flux_log"] - (np.sin(5) - 6 + 0.1)) < 1e-9


def test_shared_minutes_leave_a_day_as_one_row_for_each_pair(spark):
    """Forty platforms share some 160 minutes; their pairs of values, over 100,000, are never rows."""
    held = {f"p{k:02d}": (range(k % 3, 200 - k), k / 10) for k in range(40)}
    found = {(r["platform_a"], r["platform_b"]): r for r in daily_differences(platforms(spark, held)).collect()}
    assert len(found) == 40 + 40 * 39 // 2
    for (a, b), r in found.items():
        met = [p for p in held if p != a] if a == b else [b]
        both, apart = set(held[a][0]) & set().union(*(held[p][0] for p in met)), held[a][1] - held[b][1]
        assert r["minutes"] == len(both)
        assert abs(r["apart"] - apart * len(both)) < 1e-9 and abs(r["apart_max"] - abs(apart)) < 1e-9
        assert abs(r["apart_abs"] - abs(apart) * len(both)) < 1e-9


def test_planted_jumps_are_found(spark):
    day = range(0, 40 * 1440, 60)
    steady = {"a": (day, 0.2), "b": (day, 0.0)}
    assert calibration.level_jumps(platforms(spark, steady)).count() == 0
    jumping = platforms(spark, {**steady, "c": (day[:480], 0.1)}, 0.01).unionByName(
        platforms(spark, {"c": (day[480:], 0.9)}, 0.01))
    found = {(r["platform_a"], r["platform_b"]): r for r in calibration.level_jumps(jumping).collect()}
    assert found.keys() == {("a", "c"), ("b", "c")}
    for pair, row in found.items():
        assert abs((row["day"] - dt.date(2022, 5, 21)).days) <= 1
        assert abs(row["level_before"] - row["level_after"] - 0.8) < 0.05


def test_runs_are_the_best_cut():
    rng = np.random.default_rng(3)
    for _ in range(20):
        values = rng.choice([0.0, 0.5, 1.0], 9) + rng.normal(0, 0.05, 9)
        best = min((sum(((p - p.mean()) ** 2).sum() + 0.3 for p in np.split(values, cuts)), len(cuts), cuts)
                   for mask in range(256) for cuts in [[k + 1 for k in range(8) if mask >> k & 1]])
        assert calibration.level_runs(values, 0.3)[1:] == best[2]
