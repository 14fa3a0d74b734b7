"""Trailing time-window mean and sample deviation of a series.

Frames are ``(t - W, t]`` in time, not rows, so missing minutes simply do not count. Each
row is computed in its own day bucket; the last ``max(W)`` of the previous bucket is copied
in as a halo so frames near midnight see their full history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import US_PER_MINUTE, to_micros
from .buckets import BUCKET, DEFAULT_BUCKET_US, OWN, with_halo

DEFAULT_WINDOWS_MIN = (15, 30, 60, 180)


def feature_columns(value_col: str = "flux_log",
                    windows_min: Sequence[int] = DEFAULT_WINDOWS_MIN) -> list[str]:
    cols = []
    for w in windows_min:
        cols += [f"{value_col}_mean_{w}min", f"{value_col}_std_{w}min"]
    return cols


def rolling_features(series: DataFrame, keys: Sequence[str] = (), value_col: str = "flux_log",
                     time_col: str = "time", windows_min: Sequence[int] = DEFAULT_WINDOWS_MIN,
                     bucket_us: int = DEFAULT_BUCKET_US, method: str = "grouped") -> DataFrame:
    """Add trailing mean and sample standard deviation (n - 1) for each window.

    Every input row is returned; the deviation is null where a frame holds one row. Rows must
    have unique times per series.

    ``method="grouped"`` (default) computes each (keys, bucket) group, halo included, with an
    online rolling pass in a pandas task: linear in the rows. ``method="window"`` uses Spark
    range frames, which re-aggregate every frame and so cost rows x frame width.
    """
    if method == "grouped":
        return _rolling_grouped(series, list(keys), value_col, time_col, windows_min, bucket_us)
    if method != "window":
        raise ValueError(f"unknown method {method!r}")
    keys = list(keys)
    widest = max(windows_min) * US_PER_MINUTE
    placed = with_halo(series.withColumn("_t", to_micros(time_col)), "_t", bucket_us,
                       lookback_us=widest)
    cols = {}
    for w in windows_min:
        width = w * US_PER_MINUTE
        frame = (Window.partitionBy(*keys, BUCKET).orderBy("_t")
                 .rangeBetween(-(width - 1), 0))
        cols[f"{value_col}_mean_{w}min"] = F.avg(value_col).over(frame)
        cols[f"{value_col}_std_{w}min"] = F.stddev_samp(value_col).over(frame)
    out = placed.withColumns(cols).filter(F.col(OWN))
    return out.select(*series.columns, *feature_columns(value_col, windows_min))


def _rolling_grouped(series: DataFrame, keys: list[str], value_col: str, time_col: str,
                     windows_min: Sequence[int], bucket_us: int) -> DataFrame:
    widest = max(windows_min) * US_PER_MINUTE
    placed = with_halo(series.withColumn("_t", to_micros(time_col)), "_t", bucket_us,
                       lookback_us=widest)
    feats = feature_columns(value_col, windows_min)
    from pyspark.sql.types import DoubleType, StructField, StructType

    out_schema = StructType([*series.schema.fields,
                             *[StructField(n, DoubleType()) for n in feats]])
    columns = list(series.columns)
    windows = list(windows_min)

    def compute(pdf):
        import numpy as np
        import pandas as pd

        pdf = pdf.sort_values("_t", kind="stable")
        index = pd.to_datetime(pdf["_t"].to_numpy(), unit="us")
        values = pd.Series(pdf[value_col].to_numpy(dtype="float64"), index=index)
        own = pdf[OWN].to_numpy()
        result = pdf.loc[own, columns].reset_index(drop=True)
        for w in windows:
            roll = values.rolling(f"{w}min", min_periods=1)
            result[f"{value_col}_mean_{w}min"] = roll.mean().to_numpy()[own]
            result[f"{value_col}_std_{w}min"] = roll.std().to_numpy()[own]
        return result.replace({np.nan: None}) if result.empty else result

    return placed.groupBy(*keys, BUCKET).applyInPandas(compute, out_schema)
