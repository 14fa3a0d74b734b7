"""Statistics of a series over a day or more before each row.

Long frames can't be copied to every bucket that needs them. What lies between the row's own bucket and
the one where its frame begins is taken from a summary with one row for each bucket: counts, means and
squared deviations of parts add up to those of the whole. A row so costs the same for any width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import US_PER_DAY, US_PER_MINUTE, to_micros
from .buckets import BUCKET, DEFAULT_BUCKET_US, OWN, bucket_expr, with_halo


def _between(rows: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    """``(keys, bucket, n, mean, squares)`` of the ``buckets - 1`` buckets before each."""
    parts = rows.groupBy(*keys, BUCKET).agg(F.struct(
        F.count("value").cast("double").alias("n"), F.avg("value").alias("mean"),
        (F.var_pop("value") * F.count("value")).alias("squares")).alias("part"))
    before = Window.partitionBy(*keys).orderBy(BUCKET).rangeBetween(1 - buckets, -1)

    def add(a, b):
        n, apart = a["n"] + b["n"], b["mean"] - a["mean"]
        return F.struct(n.alias("n"), (a["mean"] + apart * b["n"] / n).alias("mean"),
                        (a["squares"] + b["squares"] + apart * apart * a["n"] * b["n"] / n).alias("squares"))

    nothing = F.struct(F.lit(0.0).alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("squares"))
    return (parts.withColumn("parts", F.collect_list("part").over(before))
            .select(*keys, BUCKET, F.aggregate("parts", nothing, add).alias("whole"))
            .select(*keys, BUCKET, "whole.*"))


def long_history(series: DataFrame, keys: Sequence[str] = (), buckets: int = 27,
                 bucket_us: int = US_PER_DAY) -> DataFrame:
    """``(keys, time, flux_log, minutes, mean, std)``: number, mean and sample deviation of ``flux_log``
    over the rows from ``buckets`` times ``bucket_us`` before each row, exclusive, to the row itself.

    The deviation is null for one row. Each row is looked at with its own bucket and once more with the
    one whose frames begin among its neighbours.
    """
    keys, span = list(keys), buckets * bucket_us
    rows = (series.select(*keys, "time", "flux_log", to_micros("time").alias("us"),
                          F.col("flux_log").alias("value"))
            .withColumn(BUCKET, bucket_expr("us", bucket_us)))
    copies = F.explode(F.array(F.struct(F.lit(True).alias("own"), F.lit(0).alias("ahead")),
                               F.struct(F.lit(False).alias("own"), F.lit(buckets).alias("ahead"))))
    both = (rows.withColumn("copy", copies).withColumn(OWN, F.col("copy.own"))
            .withColumn(BUCKET, F.col(BUCKET) + F.col("copy.ahead")).drop("copy")
            .join(_between(rows, keys, buckets), [*keys, BUCKET]))

    def compute(pdf):
        import numpy as np

        pdf = pdf.sort_values("us")
        own = pdf[OWN].to_numpy()
        values, us = pdf["value"].to_numpy(), pdf["us"].to_numpy()
        out = pdf.loc[own, [*keys, "time", "flux_log"]]
        # Sums of differences from a value of the frame keep their digits.
        base = values[own][0] if own.any() else 0.0
        here, old = values[own] - base, values[~own] - base
        left = np.searchsorted(us[~own] + span, us[own], side="right")
        n_mid, mean_mid, squares_mid = (pdf[c].iloc[0] for c in ("n", "mean", "squares"))
        apart = mean_mid - base if n_mid else 0.0

        def total(power, middle):
            ahead = np.append(np.cumsum((old ** power)[::-1])[::-1], 0.0)
            return np.cumsum(here ** power) + ahead[left] + middle

        n = total(0, n_mid)
        first, second = total(1, n_mid * apart), total(2, squares_mid + n_mid * apart ** 2)
        spread = np.maximum(second - first ** 2 / n, 0) / np.maximum(n - 1, 1)
        return out.assign(minutes=n.astype("int64"), mean=base + first / n,
                          std=[s if k > 1 else None for s, k in zip(np.sqrt(spread), n)])

    kinds = "".join(f"`{k}` {series.schema[k].dataType.simpleString()}, " for k in keys)
    return both.groupBy(*keys, BUCKET).applyInPandas(
        compute, kinds + "time timestamp_ntz, flux_log double, minutes long, mean double, std double")


def quiet_level(series: DataFrame, keys: Sequence[str] = (), hours: int = 24, share: float = 0.25,
                bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """``(keys, time, flux_log, minutes, background)``: the value below which a ``share`` of the rows of the
    past ``hours`` lies, which short flares hardly raise.

    It is one of the rows' values, exact up to rounding the rank down. Frames are at most one bucket wide.
    """
    keys, minutes = list(keys), hours * 60
    rows = with_halo(series.select(*keys, "time", "flux_log", to_micros("time").alias("us")), "us", bucket_us,
                     lookback_us=minutes * US_PER_MINUTE)

    def compute(pdf):
        import pandas as pd

        pdf = pdf.sort_values("us")
        frames = pd.Series(pdf["flux_log"].to_numpy(), pd.to_datetime(pdf["us"].to_numpy(), unit="us")
                           ).rolling(f"{minutes}min")
        out = pdf[[*keys, "time", "flux_log"]].assign(
            minutes=frames.count().to_numpy().astype("int64"),
            background=frames.quantile(share, interpolation="lower").to_numpy())
        return out[pdf[OWN].to_numpy()]

    kinds = "".join(f"`{k}` {series.schema[k].dataType.simpleString()}, " for k in keys)
    return rows.groupBy(*keys, BUCKET).applyInPandas(
        compute, kinds + "time timestamp_ntz, flux_log double, minutes long, background double")
