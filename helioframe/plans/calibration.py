"""Calibration of the platforms against each other.

Platforms measure the same Sun, so on shared minutes they should agree. One offset for each platform makes
them agree best, puts all of them on a common scale, and shows on which days a calibration jumps.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.agreement import daily_differences
from ..sources.sinks import write_parquet
from .flux import clean_flux_by_platform
from .workspace import run_folder, stored

#: Log flux at or below this holds no signal.
NO_SIGNAL = -9.9


def _signal(spark: SparkSession, root: str) -> DataFrame:
    return clean_flux_by_platform(spark, root).filter(F.col("flux_log") > NO_SIGNAL)


def best_offsets(platforms: list[str], pairs: list[tuple[str, str, int, float]]) -> dict[str, tuple]:
    """``{platform: (group, size of the group, offset)}`` from ``(a, b, shared minutes, sum of a - b)``.

    The offsets solve the least-squares equations of all shared minutes. Platforms that are linked through
    others form a group, named after its first platform, whose offsets have the mean 0.
    """
    place = {p: n for n, p in enumerate(sorted(platforms))}
    matrix, apart = np.zeros((len(place), len(place))), np.zeros(len(place))
    group = np.arange(len(place))
    for a, b, n, total in pairs:
        i, j = place[a], place[b]
        matrix[[i, j], [i, j]] += n
        matrix[[i, j], [j, i]] -= n
        apart[i] += total
        apart[j] -= total
        group[group == max(group[i], group[j])] = min(group[i], group[j])
    names = sorted(place)
    found = {}
    for first in np.unique(group):
        members = np.flatnonzero(group == first)
        offsets = np.linalg.lstsq(matrix[np.ix_(members, members)], apart[members], rcond=None)[0]
        offsets -= offsets.mean()
        found |= {names[m]: (names[first], len(members), float(o)) for m, o in zip(members, offsets)}
    return found


def platform_offsets(series: DataFrame) -> DataFrame:
    """``(platform, group_id, group_size, shared_minutes, offset)`` of each platform in ``series``.

    Only one row for each pair of platforms leaves the tasks, whatever the number of minutes.
    """
    spark = series.sparkSession
    pairs = (daily_differences(series).groupBy("platform_a", "platform_b")
             .agg(F.sum("minutes"), F.sum("apart")).collect())
    shared = {a: minutes for a, b, minutes, _ in pairs if a == b}
    found = best_offsets(list(shared), [tuple(r) for r in pairs if r[0] != r[1]])
    return spark.createDataFrame([(p, group, size, shared[p], offset)
                                  for p, (group, size, offset) in found.items()],
                                 "platform string, group_id string, group_size long, shared_minutes long, "
                                 "offset double")


def calibrate_platforms(spark: SparkSession, root: str) -> DataFrame:
    """One offset for each platform, by which all agree best on the minutes they share."""
    return platform_offsets(_signal(spark, root))


def on_common_scale(series: DataFrame) -> DataFrame:
    """``(group_id, time, platforms, flux_log)``: the mean of a group's corrected values per minute."""
    offsets = platform_offsets(series).select("platform", "group_id", "offset")
    return (series.join(F.broadcast(offsets), "platform").groupBy("group_id", "time")
            .agg(F.count("*").alias("platforms"), F.avg(F.col("flux_log") - F.col("offset")).alias("flux_log")))


def merge_calibrated_flux(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """All platforms merged on a common scale, written to ``target`` or a new shared folder."""
    target = target or run_folder(spark, "calibrated-flux")
    write_parquet(on_common_scale(stored(_signal(spark, root), "platform-series")), target)
    return spark.read.parquet(target)


def level_runs(values: np.ndarray, penalty: float) -> list[int]:
    """Starts of the runs that ``values`` are best cut into: least squared deviations from the runs' means
    plus ``penalty`` for each run; of equally good cuts, one with the fewest runs."""
    values = values - values.mean()
    n = len(values)
    first, second = (np.append(0.0, np.cumsum(values ** p)) for p in (1, 2))
    cost, runs, start = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for end in range(1, n + 1):
        sums, sizes = first[end] - first[:end], end - np.arange(end)
        spread = np.maximum(second[end] - second[:end] - sums ** 2 / sizes, 0)
        whole = cost[:end] + spread + penalty
        best = np.flatnonzero(whole <= whole.min() + 1e-12)
        start[end] = best[np.argmin(runs[best])]
        cost[end], runs[end] = whole[start[end]], runs[start[end]] + 1
    cuts = [n]
    while cuts[-1]:
        cuts.append(int(start[cuts[-1]]))
    return cuts[:0:-1]


def calibration_jumps(spark: SparkSession, root: str, penalty: float = 0.05) -> DataFrame:
    """Days on which the difference between two platforms changes its level."""
    return level_jumps(_signal(spark, root), penalty)


def level_jumps(series: DataFrame, penalty: float = 0.05) -> DataFrame:
    """``(platform_a, platform_b, day, level_before, level_after)`` for each change of the mean daily
    difference. A pair has one row for each day, so its days fit one task whatever the cadence."""
    daily = daily_differences(series).filter("platform_a < platform_b").select(
        "platform_a", "platform_b", "day", (F.col("apart") / F.col("minutes")).alias("apart"))

    def cut(pdf):
        import pandas as pd

        pdf = pdf.sort_values("day")
        starts = level_runs(pdf["apart"].to_numpy(), penalty)
        levels = [part.mean() for part in np.split(pdf["apart"].to_numpy(), starts[1:])]
        return pd.DataFrame({"platform_a": pdf["platform_a"].iloc[0], "platform_b": pdf["platform_b"].iloc[0],
                             "day": pdf["day"].iloc[starts[1:]].to_numpy(), "level_before": levels[:-1],
                             "level_after": levels[1:]})

    return daily.groupBy("platform_a", "platform_b").applyInPandas(
        cut, "platform_a string, platform_b string, day date, level_before double, level_after double")
