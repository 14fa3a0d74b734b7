"""Approximate statistics against exact ones, and the forecasting model's outputs."""

import os

import numpy as np
from pyspark.sql import functions as F

from helioframe.functions.time import month_start
from helioframe.plans import flux, model, monitoring

from .conftest import data_dir


def _root():
    return os.path.join(data_dir(), "sf0.01")


def test_quantile_estimates_lie_within_rank_error(spark):
    est = {(r["platform"], r["month"]): r for r in monitoring.approx_flux_quantiles(spark, _root()).collect()}
    series = flux.clean_flux_by_platform(spark, _root()).withColumn("month", month_start("time"))
    groups = {}
    for r in series.select("platform", "month", "flux_log").collect():
        groups.setdefault((r["platform"], r["month"]), []).append(r["flux_log"])
    assert set(groups) == set(est)
    for key, values in groups.items():
        v = np.sort(np.array(values))
        n = len(v)
        row = est[key]
        assert row["n"] == n
        qs = [row["q25"], row["q50"], row["q75"], row["q99"]]
        assert qs == sorted(qs) and v[0] <= qs[0] and qs[-1] <= v[-1]
        for level, q in zip(monitoring.QUANTILE_LEVELS, qs):
            lo = np.searchsorted(v, q, side="left") + 1
            hi = np.searchsorted(v, q, side="right")
            assert lo <= hi, "estimate must be a value of the group"
            target = level * n
            assert min(abs(lo - target), abs(hi - target)) <= max(0.01 * n, 1) or lo <= target <= hi


def test_active_minutes_close_to_exact(spark):
    got = {(r["platform"], r["month"]): r["minutes_est"]
           for r in monitoring.approx_active_minutes(spark, _root()).collect()}
    occ = flux.occupied_minutes(spark, _root()).withColumn(
        "month", month_start(F.timestamp_add("MICROSECOND", "bin_us",
                                             F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))))
    exact = {(r["platform"], r["month"]): r["n"]
             for r in occ.groupBy("platform", "month").agg(F.count(F.lit(1)).alias("n")).collect()}
    for key, value in got.items():
        truth = exact.get(key, 0)
        if truth < 1000:
            assert value == truth, key
        else:
            assert abs(value - truth) <= 0.05 * truth, key


def test_forecast_outputs(spark):
    scored = model.forecast_flare_probability(spark, _root())
    rows = scored.select("p_event", "holdout").collect()
    assert all(0.0 <= r["p_event"] <= 1.0 + 1e-9 for r in rows)
    assert any(r["holdout"] for r in rows) and not all(r["holdout"] for r in rows)
    skill = model.forecast_skill(spark, _root()).collect()
    assert [r["threshold"] for r in skill] == list(model.THRESHOLDS)
    n = sum(1 for r in rows if r["holdout"])
    assert all(r["tp"] + r["fp"] + r["fn"] + r["tn"] == n for r in skill)
