"""Merging late-arriving inputs into published tables so they match a full rebuild.

Published tables are Parquet folders partitioned by a coarse time key (day for the log-flux series and
the training table, month for the catalogue). A merge reads and rewrites only the partitions that the
increment can reach. Each change is published as a whole (see :mod:`helioframe.sources.versions`), so
a merge that stops can simply run again:

* flux: the one-minute bins are kept as state. Bins of the days that hold samples of the increment are
  recomputed from every sample of those days. The gap fill then runs over these days, the next days
  with values on either side, and the first and last bins of all others, which a small table keeps;
* training table: a changed minute reaches the features of the next three hours, the labels of the hour
  before, and through the events of an outage the first row after it;
* catalogue: the peak times that events of the increment claim are re-decided from every
  event at those times, and the months holding them are rewritten.

Each merge recomputes from full inputs of the touched keys, so merging the same increment
again changes nothing. Lists of days are held by Spark's driver; there are few, whatever the data.
"""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import US_PER_DAY, month_start
from ..operators.catalogue import dedup_by_priority, union_sources
from ..operators.series import GAP_LIMIT, fill_gaps, log_series, minute_bins
from ..session import materialize
from ..sources import reports as rep
from ..sources.tables import read_table
from ..sources.versions import VersionedTable
from .catalogue import service_events
from .flux import valued_samples
from .training import build_training_table
from .workspace import run_folder

DEFAULT_CUTOFF = _dt.datetime(2022, 7, 1)


def day_of(time: Column | str) -> Column:
    """Days since 1970 of a zone-less timestamp."""
    return F.datediff(F.col(time) if isinstance(time, str) else time, F.lit("1970-01-01").cast("date"))


def days_of(rows: DataFrame, time_col: str = "time") -> set[int]:
    """The days on which ``rows`` have a time."""
    found = rows.select(day_of(time_col).alias("day")).distinct().collect()
    return {r["day"] for r in found if r["day"] is not None}


def in_days(rows: DataFrame, days: Iterable[int], time_col: str = "time") -> DataFrame:
    """The ``rows`` of some days. Files and row groups outside their span are skipped."""
    days = sorted(days)
    if not days:
        return rows.limit(0)
    first = F.lit(_dt.date(1970, 1, 1) + _dt.timedelta(days[0])).cast("timestamp_ntz")
    after = F.lit(_dt.date(1970, 1, 1) + _dt.timedelta(days[-1] + 1)).cast("timestamp_ntz")
    return rows.filter((F.col(time_col) >= first) & (F.col(time_col) < after)
                       & day_of(time_col).isin(days))


def _ints(table: VersionedTable, spark: SparkSession) -> set[int]:
    return {int(value) for value in table.values(spark)} if table.exists(spark) else set()


class FluxTable:
    """A published log-flux table (partitioned by day) with its one-minute bin state, for one
    merged series or one series per value of ``keys``."""

    def __init__(self, folder: str, keys: tuple[str, ...] = ()):
        self.folder = folder
        self.keys = list(keys)
        self.bins = VersionedTable(os.path.join(folder, "minute_bins"), "day")
        self.edges = VersionedTable(os.path.join(folder, "day_edges"), "month")
        self.table = VersionedTable(os.path.join(folder, "flux_log"), "day")

    def exists(self, spark: SparkSession) -> bool:
        return self.table.exists(spark)

    def create(self, samples: DataFrame, archive_files: DataFrame) -> None:
        bins = minute_bins(valued_samples(samples, archive_files), self.keys)
        self.bins.write(bins.withColumn("day", F.floor(F.col("bin_us") / F.lit(US_PER_DAY)).cast("int")))
        spark = samples.sparkSession
        self.edges.write(self._edges(self.bins.read(spark)))
        self.table.write(self._series(self.bins.read(spark)))

    def _edges(self, bins: DataFrame) -> DataFrame:
        """First and last bins of each day, with and without a value. ``month`` is one of 32 days."""
        def bin_at(pick, valid: bool) -> Column:
            here = F.when(F.col("flux").isNotNull(), F.col("bin_us")) if valid else F.col("bin_us")
            return pick(F.struct("bin_us", "flux"), here)
        ends = [bin_at(pick, valid) for pick in (F.min_by, F.max_by) for valid in (True, False)]
        return (bins.groupBy(*self.keys, "day")
                .agg(F.array_distinct(F.array_compact(F.array(*ends))).alias("ends"),
                     (F.count("flux") > 0).alias("valid"))
                .withColumn("month", F.shiftright("day", 5)))

    def _series(self, bins: DataFrame, limit: int = GAP_LIMIT) -> DataFrame:
        out = log_series(fill_gaps(bins, self.keys, limit=limit), self.keys)
        return out.filter(F.col("flux_log").isNotNull()).withColumn("day", day_of("time"))

    def read(self, spark: SparkSession, days: Iterable[int] | None = None) -> DataFrame:
        return self.table.read(spark, days).select(*self.keys, "time", "flux_log")

    def read_bins(self, spark: SparkSession) -> DataFrame:
        return self.bins.read(spark).drop("day")

    def _reach(self, edges: DataFrame, days: set[int]) -> set[int]:
        """``days``, the next days with values on either side in every series, and the days beside these,
        which can hold the first filled bins of a gap."""
        asked = F.explode(F.array(*[F.lit(d) for d in sorted(days)])).alias("asked")
        near = (edges.filter("valid").groupBy(*self.keys).agg(F.collect_set("day").alias("days"))
                .select("days", asked)
                .select(F.explode(F.array(
                    F.array_max(F.filter("days", lambda d: d < F.col("asked"))),
                    F.array_min(F.filter("days", lambda d: d > F.col("asked"))))).alias("day"))
                .filter("day is not null").distinct().collect())
        return {d + k for d in days | {r["day"] for r in near} for k in (-1, 0, 1)}

    def refresh(self, samples: DataFrame, archive_files: DataFrame, days: set[int]) -> set[int]:
        """Recompute ``days`` from ``samples``, which are all their samples. Returns the days whose rows
        this can change, now or in an earlier attempt that stopped."""
        if not days:
            return set()
        spark = samples.sparkSession
        fresh = minute_bins(valued_samples(samples, archive_files), self.keys)
        self.bins.write(fresh.withColumn("day", F.floor(F.col("bin_us") / F.lit(US_PER_DAY)).cast("int")),
                        days)
        months = {d >> 5 for d in days}
        others = self.edges.read(spark, months).filter(~F.col("day").isin(sorted(days)))
        self.edges.write(others.unionByName(self._edges(self.bins.read(spark, days))), months)

        edges = self.edges.read(spark)
        reached = self._reach(edges, days)
        # The bins at the ends of all other days bound the gaps; what they fill among themselves is dropped.
        beyond = (edges.filter(~F.col("day").isin(sorted(reached)))
                  .select(*self.keys, F.inline("ends")))
        near = self.bins.read(spark, reached).select(*self.keys, "bin_us", "flux")
        series = materialize(self._series(near.unionByName(beyond))
                             .filter(F.col("day").isin(sorted(reached))))
        published = self.table.read(spark, reached)
        changed = {r["day"] for r in
                   series.alias("n").join(published.alias("o"), [*self.keys, "time"], "full")
                   .filter(~F.col("n.flux_log").eqNullSafe(F.col("o.flux_log")))
                   .select(F.coalesce("n.day", "o.day").alias("day")).distinct().collect()}
        if changed:
            self.table.write(series.filter(F.col("day").isin(sorted(changed))), changed)
        return reached

    def merge(self, samples: DataFrame, archive_files: DataFrame, increment: DataFrame) -> set[int]:
        """Merge ``increment`` (sample rows) given ``samples``, every sample old and new; returns the
        days that it can change."""
        days = days_of(increment)
        return self.refresh(in_days(samples, days), archive_files, days)


class TrainingTable:
    """A published training table, partitioned by day, that follows a series and a catalogue."""

    def __init__(self, folder: str):
        self.table = VersionedTable(os.path.join(folder, "training"), "day")

    def exists(self, spark: SparkSession) -> bool:
        return self.table.exists(spark)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark).drop("day")

    def refresh(self, flux: FluxTable, catalogue: DataFrame, days: set[int]) -> set[int]:
        """Recompute the rows that changes of the series or the catalogue on ``days`` can reach, and
        return their days.

        An event marks the first row after it, however long an outage lasts. So besides the days around
        a change, the next day with rows is recomputed, and the last one before tells where rows resume.
        """
        spark = catalogue.sparkSession
        if not days and self.exists(spark):
            return set()
        with_rows = _ints(self.table, spark)
        later = {min((t for t in with_rows if t > d + k), default=d) for d in days for k in (0, 1)}
        reached = {d + k for d in days | later for k in (-1, 0, 1)}
        earlier = {max((t for t in with_rows - reached if t < d), default=d) for d in reached}
        read = reached | {d + 1 for d in reached} | {d + k for d in reached | earlier for k in (-1, 0)}
        rows = build_training_table(flux.read(spark, read), catalogue).withColumn("day", day_of("time"))
        self.table.write(rows.filter(F.col("day").isin(sorted(reached))), reached)
        return reached


def upsert_clean_flux(spark: SparkSession, root: str,
                      cutoff: _dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Build the table from files written before ``cutoff``, merge the later files, return it."""
    samples = read_table(spark, root, "flux_samples")
    archive = read_table(spark, root, "archive_files")
    c = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    old_files = archive.filter(F.col("modified_at") < c).select("file_path")
    new_files = archive.filter(F.col("modified_at") >= c).select("file_path")
    table = FluxTable(run_folder(spark, "flux-upsert"))
    table.create(samples.join(old_files, "file_path", "left_semi"), archive)
    increment = samples.join(new_files, "file_path", "left_semi")
    table.merge(samples, archive, increment)
    return table.read(spark)


class CatalogueTable:
    """A published catalogue partitioned by month."""

    def __init__(self, folder: str):
        self.table = VersionedTable(os.path.join(folder, "catalogue"), "month")

    def exists(self, spark: SparkSession) -> bool:
        return self.table.exists(spark)

    def create(self, events: DataFrame) -> None:
        self.table.write(dedup_by_priority(events).withColumn("month", month_start("datetime")))

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark).select("datetime", "class")

    def merge(self, events: DataFrame, increment: DataFrame) -> None:
        """Merge ``increment`` events given ``events``, every event old and new."""
        spark = events.sparkSession
        touched = materialize(increment.select("datetime").distinct())
        decided = dedup_by_priority(events.join(touched, "datetime", "left_semi"))
        old = self.table.read(spark)
        months = touched.select(month_start("datetime").alias("month")).distinct()
        kept = old.join(months, "month", "left_semi").join(touched, "datetime", "left_anti")
        rows = kept.drop("month").unionByName(decided).withColumn("month", month_start("datetime"))
        self.table.write(rows, months)


def _catalogue_events(lines: DataFrame, hek: DataFrame) -> DataFrame:
    return union_sources(rep.scan_noaa_reports(lines), service_events(hek))


def upsert_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Build the catalogue from the 2021 report files and the service rows peaking before
    2022, merge every other row, and return the catalogue."""
    lines = read_table(spark, root, "report_lines")
    hek = read_table(spark, root, "hek_events")
    old_lines_cond = F.regexp_extract("file_path", r"([^/]*)$", 1).contains("2021")
    old_hek_cond = F.coalesce(F.col("event_peaktime") < F.lit("2022-01-01"), F.lit(False))
    table = CatalogueTable(run_folder(spark, "catalogue-upsert"))
    table.create(_catalogue_events(lines.filter(old_lines_cond), hek.filter(old_hek_cond)))
    increment = _catalogue_events(lines.filter(~old_lines_cond), hek.filter(~old_hek_cond))
    table.merge(_catalogue_events(lines, hek), increment)
    return table.read(spark)
