"""Streaming versions of the flux, catalogue and training jobs.

Each stream stages its micro-batches (see :mod:`.staging`) and, per batch, updates the published tables by
recomputing only what the batch can reach: the days of its samples and the next ones with values, the
months of its events. Results after all input is processed equal the batch jobs over the whole tables,
whatever the arrival order and batching.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import from_micros
from ..operators.catalogue import union_sources
from ..plans.catalogue import service_events
from ..plans.flux import gaps_between
from ..plans.incremental import CatalogueTable, FluxTable, TrainingTable, day_of, days_of
from ..plans.workspace import run_folder
from ..session import materialize
from ..sources import reports as rep
from ..sources.tables import RAW_TABLES, read_table, table_path
from .staging import StagedInput, read_stream, run_to_completion


LISTING = "file_path string, variables array<string>"


def _schema(spark: SparkSession, root: str, name: str):
    return read_table(spark, root, name).schema


class FluxStream:
    """Keeps a FluxTable current from a stream of sample rows and the archive listing.

    The listing is a static table, or a stream of its own (``archive_files`` None): samples of files that
    are not listed yet wait, and count as soon as :meth:`handle_listing` gets their file.
    """

    def __init__(self, folder: str, archive_files: DataFrame | None, keys: tuple[str, ...] = ()):
        self.folder = folder
        self.table = FluxTable(os.path.join(folder, "table"), keys)
        self.samples = StagedInput(folder, "flux_samples", day_of("time"))
        self.file_days = StagedInput(folder, "file_days")
        self.listing = StagedInput(folder, "archive_files")
        self.archive = archive_files

    def _refresh(self, spark: SparkSession, days: set[int], schema) -> set[int]:
        """Recompute ``days`` from their staged samples; returns the days that this can change."""
        archive = self.archive if self.archive is not None else self.listing.read(spark, LISTING)
        samples = self.samples.read(spark, schema, days)
        if self.table.exists(spark):
            return self.table.refresh(samples, archive, days)
        self.table.create(samples, archive)
        return days

    def handle(self, batch: DataFrame, batch_id: int) -> set[int]:
        self.samples.write_batch(batch, batch_id)
        if self.archive is None:
            self.file_days.write_batch(batch.select("file_path", day_of("time").alias("day")).distinct(),
                                       batch_id)
        return self._refresh(batch.sparkSession, days_of(batch), batch.schema)

    def handle_listing(self, batch: DataFrame, batch_id: int, schema) -> set[int]:
        """Add files to the listing. Only the days of their samples are recomputed."""
        spark = batch.sparkSession
        self.listing.write_batch(batch, batch_id)
        waiting = self.file_days.read(spark, "file_path string, day int")
        days = {r["day"] for r in waiting.join(batch.select("file_path"), "file_path", "left_semi")
                .select("day").distinct().collect()}
        return self._refresh(spark, days, schema) if days else set()

    def run(self, spark: SparkSession, samples_path: str, schema, max_files: int | None = None):
        stream = read_stream(spark, samples_path, schema, max_files)
        run_to_completion(stream, self.handle, os.path.join(self.folder, "checkpoint"))


def stream_clean_flux(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    job = FluxStream(run_folder(spark, "stream-flux"), read_table(spark, root, "archive_files"))
    job.run(spark, table_path(root, "flux_samples"), _schema(spark, root, "flux_samples"),
            max_files)
    return job.table.read(spark)


def stream_minute_means_by_platform(spark: SparkSession, root: str,
                                    max_files: int | None = None) -> DataFrame:
    job = FluxStream(run_folder(spark, "stream-means"), read_table(spark, root, "archive_files"),
                     keys=("platform",))
    job.run(spark, table_path(root, "flux_samples"), _schema(spark, root, "flux_samples"),
            max_files)
    bins = job.table.read_bins(spark)
    return bins.select("platform", from_micros("bin_us").alias("time"), "n_samples", "n_valid",
                       F.col("flux").alias("mean_flux"), "max_flux")


def stream_gap_inventory(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    job = FluxStream(run_folder(spark, "stream-gaps"), read_table(spark, root, "archive_files"),
                     keys=("platform",))
    job.run(spark, table_path(root, "flux_samples"), _schema(spark, root, "flux_samples"),
            max_files)
    occupied = job.table.read_bins(spark).filter(F.col("n_raw_valid") > 0).select(
        "platform", "bin_us")
    return gaps_between(occupied, ["platform"])


class CatalogueStream:
    """Keeps a CatalogueTable current from streams of report lines and service rows.

    Staged are the events found in a batch, by month, so nothing is parsed twice.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self.table = CatalogueTable(os.path.join(folder, "table"))
        month = (F.year("datetime") * 12 + F.month("datetime")).cast("int")
        self.lines = StagedInput(folder, "report_lines", month)
        self.hek = StagedInput(folder, "hek_events", month)

    def handler(self, source: StagedInput, lines_schema, hek_schema):
        def handle(batch: DataFrame, batch_id: int) -> set[int]:
            spark = batch.sparkSession
            lines = batch if source is self.lines else spark.createDataFrame([], lines_schema)
            hek = batch if source is self.hek else spark.createDataFrame([], hek_schema)
            new = materialize(union_sources(rep.scan_noaa_reports(lines), service_events(hek)))
            source.write_batch(new, batch_id)
            months = {r[0] for r in new.select(source.part_of).distinct().collect()}
            events = self.lines.read(spark, new.schema, months).unionByName(
                self.hek.read(spark, new.schema, months))
            if not self.table.exists(spark):
                self.table.create(events)
            else:
                self.table.merge(events, new)
            return days_of(new, "datetime")
        return handle

    def run(self, spark: SparkSession, root: str, max_files: int | None = None) -> None:
        ls, hs = _schema(spark, root, "report_lines"), _schema(spark, root, "hek_events")
        for name, source, schema in (("report_lines", self.lines, ls), ("hek_events", self.hek, hs)):
            stream = read_stream(spark, table_path(root, name), schema, max_files)
            run_to_completion(stream, self.handler(source, ls, hs),
                              os.path.join(self.folder, "checkpoint", name))


def stream_catalogue(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    job = CatalogueStream(run_folder(spark, "stream-catalogue"))
    job.run(spark, root, max_files)
    return job.table.read(spark)


class TrainingStream:
    """Keeps a training table current from streams of samples, archive listing, report lines and service
    rows, in any order. Each batch updates the days that it can reach.

    What a batch can reach depends on its rows alone, so a batch that comes again after a stop updates the
    same days.
    """

    def __init__(self, folder: str, schemas: dict):
        self.folder = folder
        self.schemas = schemas
        self.flux = FluxStream(os.path.join(folder, "flux"), None)
        self.catalogue = CatalogueStream(os.path.join(folder, "catalogue"))
        self.table = TrainingTable(folder)

    def _changed(self, name: str, batch: DataFrame, batch_id: int) -> set[int]:
        """The days that a batch of the input ``name`` changes in the series or the catalogue."""
        if name == "flux_samples":
            return self.flux.handle(batch, batch_id)
        if name == "archive_files":
            return self.flux.handle_listing(batch, batch_id, self.schemas["flux_samples"])
        source = {"report_lines": self.catalogue.lines, "hek_events": self.catalogue.hek}[name]
        return self.catalogue.handler(source, self.schemas["report_lines"], self.schemas["hek_events"])(
            batch, batch_id)

    def handle(self, name: str, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        days = self._changed(name, batch, batch_id)
        if not self.flux.table.exists(spark):
            return
        catalogue = (self.catalogue.table.read(spark) if self.catalogue.table.table.exists(spark)
                     else spark.createDataFrame([], "datetime timestamp_ntz, class string"))
        self.table.refresh(self.flux.table, catalogue, days)

    def run(self, spark: SparkSession, name: str, path: str, max_files: int | None = None) -> None:
        """Take in what has arrived in the folder ``path`` of the input ``name``."""
        stream = read_stream(spark, path, self.schemas[name], max_files)
        run_to_completion(stream, lambda batch, batch_id: self.handle(name, batch, batch_id),
                          os.path.join(self.folder, "checkpoint", name))


def stream_features_labels(spark: SparkSession, root: str, max_files: int | None = None
                           ) -> DataFrame:
    """Training table kept current while all four raw tables arrive as streams."""
    job = TrainingStream(run_folder(spark, "stream-training"),
                         {name: _schema(spark, root, name) for name in RAW_TABLES})
    # Samples last: with the listing and events in place, they are worked through once.
    for name in reversed(RAW_TABLES):
        job.run(spark, name, table_path(root, name), max_files)
    return job.table.read(spark)
