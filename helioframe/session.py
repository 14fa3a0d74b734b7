"""Spark session helpers."""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "helioframe", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def materialize(df):
    """Compute ``df`` once and cut its lineage, for intermediates that later steps read more
    than once (minute bins, kept training rows, the catalogue).

    The rows are written to the shared folder named by ``spark.checkpoint.dir``, which must be set,
    so they survive the loss of any executor.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        folder = checkpoint_dir(df.sparkSession)
        if not folder:
            raise RuntimeError("spark.checkpoint.dir is not set; it names the shared checkpoint folder")
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)
