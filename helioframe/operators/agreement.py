"""Differences between platforms on the minutes they share.

The pairs of a minute grow with the square of its platforms, so they are never written out as rows. A day
is gathered with one value for each platform and minute, and leaves as one row for each pair of platforms.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_rows(values: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(a, b, minutes, apart, apart_abs, apart_max)`` for the pairs ``a < b`` of rows in ``values`` that
    share a column. Missing values are NaN."""
    held = ~np.isnan(values)
    filled = np.where(held, values, 0.0)
    found = []
    for a in range(len(values) - 1):
        at = np.flatnonzero(held[a])
        both = held[a + 1:, at]
        minutes = np.count_nonzero(both, axis=1)
        some = np.flatnonzero(minutes)
        apart = np.where(both[some], filled[a, at] - filled[a + 1:, at][some], 0.0)
        total = apart.sum(axis=1)
        np.abs(apart, out=apart)
        found.append((np.full(len(some), a), some + a + 1, minutes[some], total, apart.sum(axis=1),
                      apart.max(axis=1, initial=0.0)))
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, int),) * 6


def daily_differences(series: DataFrame) -> DataFrame:
    """``(platform_a, platform_b, day, minutes, apart, apart_abs, apart_max)`` of ``series(platform, time,
    flux_log)``: for each day and two platforms that share minutes, their number and the sum, absolute sum
    and largest absolute value of the differences a - b.

    Each platform also has a row with itself, whose ``minutes`` are those that any other platform has too.
    """
    def compare(pdf):
        import pandas as pd

        row, names = pd.factorize(pdf["platform"], sort=True)
        column, times = pd.factorize(pdf["time"])
        values = np.full((len(names), len(times)), np.nan)
        values[row, column] = pdf["flux_log"]
        held = ~np.isnan(values)
        alone = np.arange(len(names))
        shared = held[:, held.sum(axis=0) > 1].sum(axis=1)
        a, b, minutes, *apart = compare_rows(values)
        names, zero = np.asarray(names, dtype=object), np.zeros(len(names))
        return pd.DataFrame({
            "platform_a": names[np.append(alone, a)], "platform_b": names[np.append(alone, b)],
            "day": pdf["_day"].iloc[0], "minutes": np.append(shared, minutes),
            **{name: np.append(zero, v) for name, v in zip(("apart", "apart_abs", "apart_max"), apart)}})

    rows = series.filter("platform is not null").select(
        "platform", "time", "flux_log", F.col("time").cast("date").alias("_day"))
    return rows.groupBy("_day").applyInPandas(
        compare, "platform_a string, platform_b string, day date, minutes long, apart double, "
                 "apart_abs double, apart_max double")
