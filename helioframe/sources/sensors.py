"""Sensor files: measure resolution, per-file sample scan, observation selection.

Sensor files arrive either already flattened to one row per sample (``flux_samples``) or as raw
files read through :func:`read_sensor_files`, which decodes each file in a Python worker with a
caller-supplied decoder and yields the same flattened rows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.flux import nan_to_null

# Variables that can hold the long-channel flux, in order of preference.
MEASURE_CANDIDATES = ("xrsb_flux", "xrsb", "flux")

DEFAULT_START = _dt.datetime(2012, 1, 1)
DEFAULT_END = _dt.datetime(2025, 7, 26)
DEFAULT_INSTRUMENT = "XRS"


def resolve_measure(archive_files: DataFrame) -> DataFrame:
    """Per '.nc' archive entry, the first candidate variable it holds (or null)."""
    measure = F.lit(None).cast("string")
    for name in reversed(MEASURE_CANDIDATES):
        measure = F.when(F.array_contains(F.col("variables"), name), F.lit(name)).otherwise(measure)
    return (archive_files.filter(F.col("file_path").endswith(".nc"))
            .select("file_path", measure.alias("measure")))


def measure_value(measure: Column | str = "measure") -> Column:
    """Value of the sample in the column its file's measure names, as double, NaN as null."""
    m = F.col(measure) if isinstance(measure, str) else measure
    value = F.lit(None).cast("double")
    for name in reversed(MEASURE_CANDIDATES):
        value = F.when(m == name, F.col(name).cast("double")).otherwise(value)
    return nan_to_null(value)


def with_measure(samples: DataFrame, archive_files: DataFrame, how: str = "inner") -> DataFrame:
    """Samples joined to their file's measure, with ``flux`` holding the measure's value.

    The listing has one row per file (two short columns here). Spark broadcasts it while its size
    in bytes is below the session's threshold, so the samples are joined where they are read; a
    larger listing is joined by shuffling both sides. Samples that already name their ``measure``, as
    those of decoded files do, need no listing.
    """
    if "measure" in samples.columns:
        named = samples if how == "left" else samples.filter("measure is not null")
        return named.withColumn("flux", measure_value("measure"))
    measures = resolve_measure(archive_files)
    if how == "inner":
        measures = measures.filter(F.col("measure").isNotNull())
    joined = samples.join(measures, "file_path", how)
    return joined.withColumn("flux", measure_value("measure"))


def scan_sensor_files(samples: DataFrame, archive_files: DataFrame) -> DataFrame:
    """First sample per time within each readable file that has a measure.

    Output ``file_path, row_no, time, flux, platform``. The first sample is the one with the
    lowest ``row_no``, even when its value is null.
    """
    valued = with_measure(samples, archive_files)
    first = F.min_by(F.struct("row_no", "flux", "platform"), "row_no")
    return (valued.groupBy("file_path", "time").agg(first.alias("s"))
            .select("file_path", "s.row_no", "time", "s.flux", "s.platform"))


def select_observations(archive_files: DataFrame, start: _dt.datetime = DEFAULT_START,
                        end: _dt.datetime = DEFAULT_END,
                        instrument: str = DEFAULT_INSTRUMENT) -> DataFrame:
    """Sensor files of one instrument whose coverage overlaps ``[start, end]``."""
    lo = F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")
    hi = F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz")
    keep = ((F.col("instrument") == instrument) & F.col("file_path").endswith(".nc")
            & (F.col("coverage_start") <= hi) & (F.col("coverage_end") >= lo))
    return (archive_files.filter(keep)
            .select("file_path", "platform", "coverage_start", "coverage_end"))


VARIABLES = ("xrsa_flux", "xrsb_flux", "xrsb", "flux")
SAMPLE_COLUMNS = ("file_path", "row_no", "time", "platform", *VARIABLES)
DECODED_SCHEMA = ("file_path string, row_no bigint, time timestamp_ntz, platform string, "
                  "xrsa_flux float, xrsb_flux float, xrsb float, flux float, "
                  "variables array<string>, problem string, measure string")

Decoder = Callable[[bytes], "object"]


def decode_sensor_files(spark: SparkSession, paths: str | list[str], decoder: Decoder,
                        platform_of: Callable[[str], str | None] | None = None,
                        name_pattern: str = "*") -> DataFrame:
    """Decode raw sensor files, in any sub-folder, into one row per file and one per sample.

    ``decoder(content)`` returns a pandas frame with a ``time`` column and any of the variable
    columns. A file's own row has no ``row_no`` and holds its ``variables``, or in ``problem`` why it
    has no samples. Both kinds of row name the file's ``measure``. Files are read with Spark's binary-file source, packed into tasks by size, and
    decoded in Arrow batches, so no file passes through the driver.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", name_pattern).load(paths).select("path", "content"))

    def decode(batches: Iterator) -> Iterator:
        import pandas as pd

        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                frame, problem = None, None
                try:
                    frame = decoder(bytes(content))
                except Exception as error:
                    problem = f"{type(error).__name__}: {error}"
                if problem is None and (frame is None or len(frame) == 0 or "time" not in frame):
                    problem = "no samples"
                held = [] if problem else [v for v in VARIABLES if v in frame]
                measure = next((v for v in MEASURE_CANDIDATES if v in held), None)
                yield pd.DataFrame({c: pd.Series([None], dtype=object) for c in SAMPLE_COLUMNS}
                                   | {"file_path": [path], "variables": [held], "problem": [problem],
                                      "measure": [measure]})
                if problem:
                    continue
                out = pd.DataFrame({
                    "file_path": path,
                    "row_no": range(len(frame)),
                    "time": pd.to_datetime(frame["time"]).astype("datetime64[us]"),
                    "platform": platform_of(path) if platform_of else None,
                })
                for name in VARIABLES:
                    out[name] = (frame[name].astype("float32") if name in frame
                                 else pd.Series([None] * len(frame), dtype="float32"))
                yield out.assign(variables=None, problem=None, measure=measure)

    return files.mapInPandas(decode, DECODED_SCHEMA)


def sensor_samples(decoded: DataFrame) -> DataFrame:
    """The samples of decoded files, in the ``flux_samples`` layout."""
    return decoded.filter(F.col("row_no").isNotNull()).select(*SAMPLE_COLUMNS)


def sensor_listing(decoded: DataFrame) -> DataFrame:
    """``file_path, variables, problem`` of each decoded file."""
    return decoded.filter(F.col("row_no").isNull()).select("file_path", "variables", "problem")


def read_sensor_files(spark: SparkSession, paths: str | list[str], decoder: Decoder,
                      platform_of: Callable[[str], str | None] | None = None) -> DataFrame:
    """The samples of raw sensor files; see :func:`decode_sensor_files` for their problems."""
    return sensor_samples(decode_sensor_files(spark, paths, decoder, platform_of))
