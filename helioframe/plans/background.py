"""The slow background of the flux: the past solar rotation, and the quiet level of the past day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.history import long_history, quiet_level
from ..session import materialize
from .flux import clean_flux


def rotation_background(spark: SparkSession, root: str) -> DataFrame:
    """Mean and deviation of log flux over the 27 days before each minute."""
    found = long_history(materialize(clean_flux(spark, root)), buckets=27)
    return found.withColumnsRenamed({"mean": "flux_log_mean_27d", "std": "flux_log_std_27d"})


def quiet_background(spark: SparkSession, root: str) -> DataFrame:
    """Lower quartile of log flux over the 24 hours before each minute."""
    return quiet_level(clean_flux(spark, root))
