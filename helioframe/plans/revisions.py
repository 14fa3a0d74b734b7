"""Inputs that change after tables were published: past states of them, and reprocessed sensor files."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources import hek as hek_src
from ..sources import reports as rep
from ..sources import sensors
from ..sources.tables import read_inputs
from .catalogue import merge_catalogue, merged_catalogue
from .flux import clean_series
from .incremental import FluxTable, TrainingTable, days_of, in_days
from .training import build_training_table
from .workspace import run_folder, stored

DEFAULT_DATES = (_dt.date(2022, 1, 1), _dt.date(2022, 7, 1), _dt.date(2023, 7, 1))


def known_inputs(tables: dict[str, DataFrame], date: _dt.date) -> dict[str, DataFrame]:
    """The raw tables as they were at the start of ``date``.

    Files became known when they were last written, and service rows when their flare had peaked. Report
    lines of files that the archive doesn't list were always known.
    """
    start = F.lit(f"{date.isoformat()} 00:00:00").cast("timestamp_ntz")
    archive, lines = tables["archive_files"], tables["report_lines"]
    known = archive.filter(F.col("modified_at") < start)
    later = archive.join(known.select("file_path"), "file_path", "left_anti").select("file_path")
    return {"archive_files": known,
            "flux_samples": tables["flux_samples"].join(known.select("file_path"), "file_path", "left_semi"),
            "report_lines": lines.join(later, "file_path", "left_anti"),
            "hek_events": hek_src.select_flare_events(
                tables["hek_events"], until=hek_src.fetch_end(date, None))}


def training_table_as_of(spark: SparkSession, root: str, dates: Sequence[_dt.date] = DEFAULT_DATES) -> DataFrame:
    """The training table as it would have been built on each of ``dates``, with the date as ``as_of``."""
    tables, found = read_inputs(spark, root), None
    for date in dates:
        known = known_inputs(tables, date)
        catalogue = merge_catalogue(rep.scan_noaa_reports(known["report_lines"]),
                                    hek_src.scan_hek_csv(known["hek_events"]))
        table = build_training_table(clean_series(known["flux_samples"], known["archive_files"]), catalogue)
        table = table.select(F.lit(date).alias("as_of"), *table.columns)
        found = table if found is None else found.unionByName(table)
    return found


def file_versions(samples: DataFrame, archive_files: DataFrame) -> DataFrame:
    """``(first, latest)``: earliest and latest readable version of every sensor file.

    Names that end in ``_vX-Y-Z.nc`` and agree before that are versions of one file; others stand alone.
    """
    measured = sensors.resolve_measure(archive_files).filter("measure is not null").select("file_path")
    files = samples.select("file_path").distinct().join(measured, "file_path")
    pattern = r"(?s)^(.*)_v([0-9]+)-([0-9]+)-([0-9]+)\.nc\z"
    numbers = [F.regexp_extract("file_path", pattern, k).try_cast("decimal(38,0)") for k in (2, 3, 4)]
    versioned = F.col("file_path").rlike(pattern)
    name = F.when(versioned, F.regexp_extract("file_path", pattern, 1)).otherwise(F.col("file_path"))
    order = F.struct(*[n.alias(f"v{k}") for k, n in enumerate(numbers)], F.col("file_path"))
    return (files.groupBy(versioned.alias("versioned"), name.alias("name"))
            .agg(F.min_by("file_path", order).alias("first"), F.max_by("file_path", order).alias("latest"))
            .select("first", "latest"))


def replace_files(samples: DataFrame, archive_files: DataFrame, versions: DataFrame, catalogue: DataFrame,
                  series: FluxTable, table: TrainingTable) -> None:
    """Put the latest version of every file in place of its first one in published tables.

    Only the days of the files that changed, and those that these days reach, are read and rewritten.
    """
    changed = versions.filter("first <> latest").select(F.explode(F.array("first", "latest")).alias("file_path"))
    days = days_of(samples.join(changed, "file_path", "left_semi"))
    latest = samples.join(versions.select(F.col("latest").alias("file_path")), "file_path", "left_semi")
    table.refresh(series, catalogue, series.refresh(in_days(latest, days), archive_files, days))


def replace_reprocessed_files(spark: SparkSession, root: str) -> DataFrame:
    """Publish both tables from the first versions of all files, replace these by the latest ones, and
    return the training table."""
    tables = read_inputs(spark, root)
    samples, archive = tables["flux_samples"], tables["archive_files"]
    # As a file, its size is known, so it is sent to the samples and these stay where they are read.
    versions = stored(file_versions(samples, archive), "file-versions")
    catalogue = materialize(merged_catalogue(spark, root))
    folder = run_folder(spark, "reprocessed")
    series, table = FluxTable(folder), TrainingTable(folder)
    series.create(samples.join(versions.select(F.col("first").alias("file_path")), "file_path", "left_semi"), archive)
    table.refresh(series, catalogue, {int(day) for day in series.table.values(spark)})
    replace_files(samples, archive, versions, catalogue, series, table)
    return table.read(spark)
