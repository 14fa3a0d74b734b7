"""Flux value expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lowest flux kept before the logarithm; smaller, zero and negative values become -10.
FLUX_FLOOR = 1e-10

# Fill value some sensor files use for a missing sample.
FILL_VALUE = -9999.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(value: Column | str) -> Column:
    """Widen to double and turn NaN into null."""
    v = _col(value).cast("double")
    return F.when(~F.isnan(v), v)


def clipped_log10(value: Column | str, floor: float = FLUX_FLOOR) -> Column:
    """log10 after raising the value to at least ``floor``; null stays null."""
    v = _col(value)
    return F.when(v.isNotNull(), F.log10(F.greatest(v, F.lit(floor))))
