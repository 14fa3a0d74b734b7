"""Output folders for jobs run against read-only inputs.

Jobs that must write (stage outputs, partitioned exports, upserted tables) and are run over a
read-only input folder write below the shared folder the cluster names in
``spark.checkpoint.dir``, one fresh sub-folder per run.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_dir
from ..sources.sinks import write_parquet


def run_folder(spark: SparkSession, name: str) -> str:
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; it names the shared output folder")
    return os.path.join(base, "helioframe", f"{name}-{uuid.uuid4().hex}")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` computed once and read back from a new shared folder.

    For intermediates with a row for each minute or sample: compressed columns take a fraction of a
    checkpoint's space, and large files are read in parts. The folder stays, like those of all outputs.
    """
    spark = rows.sparkSession
    folder = run_folder(spark, name)
    write_parquet(rows, folder)
    return spark.read.schema(rows.schema).parquet(folder)
