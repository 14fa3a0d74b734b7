"""The training table in one pass, against its steps one by one, on series made up for the test."""

import datetime as dt
import random

import pytest

from helioframe.functions.time import US_PER_HOUR
from helioframe.operators.labels import align_events, forward_max
from helioframe.plans.training import TRAINING_COLUMNS, build_training_table, kept_rows

START = dt.datetime(2022, 4, 1, 20)


def made_up(spark, seed):
    """Series with lone minutes and outages of up to days, and events before, within and after them."""
    rng, rows = random.Random(seed), []
    for platform in ("a", "b", None):
        m = rng.randrange(600)
        while m < 9000:
            rows.append((platform, START + dt.timedelta(minutes=m), rng.gauss(-6, 0.5)))
            m += 1 if rng.random() > 0.03 else rng.choice([2, 14, 15, 16, 40, 170, 400, 2500])
    times = {START + dt.timedelta(seconds=rng.choice([60, 7]) * rng.randrange(-3000, 9500)) for _ in range(150)}
    return (spark.createDataFrame(rows, "platform string, time timestamp_ntz, flux_log double"),
            spark.createDataFrame([(t, rng.choice(["B1", "C2", "M3", "X1", "?"])) for t in sorted(times)],
                                  "datetime timestamp_ntz, class string"))


@pytest.mark.parametrize("seed,hours", [(1, 24), (2, 3), (3, 24), (4, 7)])
def test_one_pass_equals_the_steps(spark, seed, hours):
    series, events = made_up(spark, seed)
    keys, bucket_us = ["platform"], hours * US_PER_HOUR
    kept = kept_rows(series, keys).localCheckpoint()
    steps = forward_max(align_events(kept, events, keys), "aligned", [60], ["label"], keys, method="window")
    found = build_training_table(series, events, keys, bucket_us=bucket_us)
    columns = ["platform", *TRAINING_COLUMNS, "label"]
    assert found.columns == columns
    expected = {(r["platform"], r["time"]): r for r in steps.select(columns).collect()}
    rows = found.collect()
    assert len(rows) == len(expected) and {r["label"] for r in rows} >= {0, 1, 2, 3, 4}
    for r in rows:
        same = expected[r["platform"], r["time"]]
        assert r["label"] == same["label"], r
        assert all(r[c] == pytest.approx(same[c], abs=1e-9) for c in TRAINING_COLUMNS[1:])


def test_only_times_and_values_are_moved(spark):
    """However many flares there are, no feature and no minute before a flare goes through a shuffle."""
    series, events = made_up(spark, 5)
    plan = build_training_table(series, events, ["platform"])._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange" in line]
    assert moved and not any("label" in line or "mean_15min" in line or "_minute" in line for line in moved)
