"""Flares in a one-minute log-flux series: a steep rise, and the decay to half of it.

Every minute that starts a steep rise is followed to its end on its own. Most flares end in their day
bucket. The others enter the next one with their base and highest flux; whole buckets, and blocks of 2, 4,
8, ... of them, whose lowest flux is above the level that would end a flare are skipped at once. From all
these possible flares, those that a pass in the order of time would meet are chosen.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import US_PER_MINUTE, from_micros, minute_start
from ..session import materialize
from .buckets import BUCKET, DEFAULT_BUCKET_US, OWN, with_halo
from .spans import first_disjoint

#: Minutes of rising flux at the start of a flare, and how much higher the last must be than the first.
RISE_MINUTES = 4
RISE_FACTOR = 1.4

LEVELS = 16
STATE = ("start long, low double, high double, peak_log double, peak long, end long, "
         f"{BUCKET} long")


def follow(minutes: np.ndarray, flux: np.ndarray, logs: np.ndarray, at: int, last: int, flare: dict) -> dict:
    """``flare`` after the rows from place ``at``: with its end, or without if it outlasts minute ``last``.

    A flare ends at the first minute after its rise whose flux is at most halfway between its base
    ``low`` and the highest so far, or before a missing minute.
    """
    apart = np.flatnonzero(np.diff(minutes[at:]) != 1)
    stop = at + apart[0] + 1 if apart.size else len(minutes)
    part = flux[at:stop]
    highest = np.maximum(np.maximum.accumulate(part), flare["high"])
    over = np.flatnonzero((part <= (flare["low"] + highest) / 2)
                          & (minutes[at:stop] >= flare["start"] + RISE_MINUTES))
    n = over[0] + 1 if over.size else len(part)
    top = at + int(np.argmax(logs[at:at + n]))
    end = None if not over.size and minutes[stop - 1] == last else int(minutes[at + n - 1])
    found = {**flare, "high": float(highest[n - 1]), "end": end}
    if logs[top] > flare["peak_log"]:
        found |= {"peak_log": float(logs[top]), "peak": int(minutes[top])}
    return found


def rises(minutes: np.ndarray, flux: np.ndarray) -> np.ndarray:
    """Places of the rows that start a steep rise over the following minutes."""
    n = len(minutes) - RISE_MINUTES + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    up = minutes[RISE_MINUTES - 1:] - minutes[:n] == RISE_MINUTES - 1
    for k in range(1, RISE_MINUTES):
        up &= flux[k:n + k] > flux[k - 1:n + k - 1]
    return np.flatnonzero(up & (flux[RISE_MINUTES - 1:] >= RISE_FACTOR * flux[:n]))


def _quiet_blocks(rows: DataFrame, keys: list[str], width: int) -> DataFrame:
    """``(keys, bucket, blocks)``: lowest and highest flux of the blocks of 1, 2, 4, ... whole buckets
    that start with each bucket, the largest first."""
    whole = (rows.groupBy(*keys, BUCKET)
             .agg(F.count("*").alias("n"), F.min("flux").alias("low"), F.max("flux").alias("high"),
                  F.min_by(F.struct("flux_log", "minute"), F.struct(-F.col("flux_log"), F.col("minute")))
                  .alias("top"))
             .filter(F.col("n") == width))
    level = F.explode(F.sequence(F.lit(0), F.lit(LEVELS)))
    return (whole.withColumn("level", level).withColumn("size", F.expr("shiftleft(1L, level)"))
            .groupBy(*keys, "size", (F.floor(F.col(BUCKET) / F.col("size")) * F.col("size")).alias(BUCKET))
            .agg(F.count("*").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"),
                 F.min_by("top", F.struct(-F.col("top.flux_log"), F.col("top.minute"))).alias("top"))
            .filter("n = size").groupBy(*keys, BUCKET)
            .agg(F.sort_array(F.collect_list(F.struct("size", "low", "high", "top")), False)
                 .alias("blocks")))


def _in_bucket(rows: DataFrame, keys: list[str], width: int) -> DataFrame:
    """All possible flares that start in each bucket, followed to its last minute."""
    names = [*keys, *[c.split()[0] for c in STATE.split(", ")]]

    def start(pdf):
        import pandas as pd

        pdf = pdf.sort_values("minute")
        minutes, flux, logs = (pdf[c].to_numpy() for c in ("minute", "flux", "flux_log"))
        own = int(pdf[OWN].sum())
        bucket = int(pdf[BUCKET].iloc[0])
        found = []
        for at in rises(minutes, flux):
            if at < own:
                new = {"start": int(minutes[at]), "low": flux[at], "high": flux[at],
                       "peak_log": logs[at], "peak": int(minutes[at])}
                found.append(follow(minutes[:own], flux[:own], logs[:own], at, (bucket + 1) * width - 1, new))
        out = pd.DataFrame(found, columns=names)
        return out.assign(**{k: pdf[k].iloc[0] for k in keys}, **{BUCKET: bucket + 1},
                          end=out["end"].astype("Int64"))

    halo = with_halo(rows.withColumn("_us", F.col("minute") * F.lit(US_PER_MINUTE)), "_us",
                     width * US_PER_MINUTE, lookahead_us=(RISE_MINUTES - 1) * US_PER_MINUTE)
    return halo.groupBy(*keys, BUCKET).applyInPandas(start, _schema(rows, keys))


def _schema(rows: DataFrame, keys: list[str]) -> str:
    return "".join(f"`{k}` {rows.schema[k].dataType.simpleString()}, " for k in keys) + STATE


def _in_next(flares: DataFrame, rows: DataFrame, keys: list[str], width: int) -> DataFrame:
    """``flares`` after the bucket that each has come to."""
    def go_on(flares, pdf):
        import pandas as pd

        if flares.empty:
            return flares
        bucket = int(flares[BUCKET].iloc[0])
        pdf = pdf.sort_values("minute")
        minutes, flux, logs = (pdf[c].to_numpy() for c in ("minute", "flux", "flux_log"))
        first, last = bucket * width, (bucket + 1) * width - 1
        if not len(minutes) or minutes[0] != first:
            return flares.assign(end=first - 1)
        found = pd.DataFrame([follow(minutes, flux, logs, 0, last, flare)
                              for flare in flares.to_dict("records")], columns=flares.columns)
        return found.assign(**{BUCKET: bucket + 1}, end=found["end"].astype("Int64"))

    place = [*keys, BUCKET]
    rows = rows.join(flares.select(*place).distinct(), place, "left_semi")
    return (flares.groupBy(*place).cogroup(rows.groupBy(*place))
            .applyInPandas(go_on, _schema(rows, keys)))


def possible_flares(series: DataFrame, keys: Sequence[str] = (),
                    bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """``(keys, start, end, peak, peak_log)`` in minutes since the epoch, for every minute of ``series``
    that starts a steep rise. These flares may overlap."""
    keys, width = list(keys), bucket_us // US_PER_MINUTE
    minute = (minute_start("time") / F.lit(US_PER_MINUTE)).cast("long")
    rows = materialize(series.select(*keys, minute.alias("minute"), "flux_log",
                                     F.pow(F.lit(10.0), "flux_log").alias("flux"))
                       .withColumn(BUCKET, F.floor(F.col("minute") / F.lit(width)).cast("long")))
    found = materialize(_in_bucket(rows.drop(BUCKET), keys, width))
    ended, going = [found.filter("end is not null")], found.filter("end is null")
    blocks = None
    while not going.isEmpty():
        blocks = blocks or materialize(_quiet_blocks(rows, keys, width))
        above = F.filter("blocks", lambda b: b["low"] > (F.col("low") + F.greatest("high", b["high"])) / 2)
        placed = materialize(going.join(blocks, [*keys, BUCKET], "left").withColumn("_skip", F.get(above, F.lit(0))))
        higher = F.col("_skip.top.flux_log") > F.col("peak_log")
        skipped = placed.filter("_skip is not null").select(
            *keys, "start", "low", F.greatest("high", "_skip.high").alias("high"),
            F.when(higher, F.col("_skip.top.flux_log")).otherwise(F.col("peak_log")).alias("peak_log"),
            F.when(higher, F.col("_skip.top.minute")).otherwise(F.col("peak")).alias("peak"), "end",
            (F.col(BUCKET) + F.col("_skip.size")).alias(BUCKET))
        followed = _in_next(placed.filter("_skip is null").select(*going.columns), rows, keys, width)
        found = materialize(skipped.unionByName(followed))
        ended.append(found.filter("end is not null"))
        going = found.filter("end is null")
    result = ended[0]
    for part in ended[1:]:
        result = result.unionByName(part)
    return result.select(*keys, "start", "end", "peak", "peak_log")


def detect_flares(series: DataFrame, keys: Sequence[str] = (),
                  bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """``(keys, start_time, end_time, peak_time, peak_log)``: the flares in ``series(keys, time,
    flux_log)``, none of which overlap.

    A flare starts at the first minute after the last flare's end from which flux rises over
    ``RISE_MINUTES`` minutes to ``RISE_FACTOR`` times its value. It ends at the first later minute
    with at most halfway between that value and the highest flux since, or before a missing minute.
    """
    keys = list(keys)
    spans = (possible_flares(series, keys, bucket_us)
             .select(*keys, (F.col("start") * F.lit(US_PER_MINUTE)).alias("start_us"),
                     (F.col("end") * F.lit(US_PER_MINUTE)).alias("end_us"), "peak", "peak_log"))
    return first_disjoint(materialize(spans), keys, bucket_us).select(
        *keys, from_micros("start_us").alias("start_time"), from_micros("end_us").alias("end_time"),
        from_micros(F.col("peak") * F.lit(US_PER_MINUTE)).alias("peak_time"), "peak_log")
