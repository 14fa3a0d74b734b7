"""Past states of the inputs and replaced files, against builds from the rows that count."""

import datetime as dt
import os

from pyspark.sql import functions as F

from helioframe.plans import flux, pairing, revisions, training
from helioframe.plans.catalogue import catalogue_inputs, merged_catalogue
from helioframe.sources.tables import read_inputs

from .conftest import data_dir


def _root():
    return os.path.join(data_dir(), "sf0.001")


def _rows(df, columns):
    return sorted(map(str, df.select(*columns).collect()))


def test_table_after_all_changes_equals_the_present_one(spark):
    dates = [dt.date(2020, 1, 1), dt.date(2030, 1, 1)]
    found = revisions.training_table_as_of(spark, _root(), dates)
    want = training.features_labels(spark, _root())
    assert found.columns == ["as_of", *want.columns]
    assert {r["as_of"] for r in found.select("as_of").distinct().collect()} == {dates[1]}
    assert _rows(found, want.columns) == _rows(want, want.columns)


def test_files_written_later_are_unknown(spark):
    tables = read_inputs(spark, _root())
    dates = sorted(r["modified_at"].date() for r in tables["archive_files"].collect())
    middle = dates[len(dates) // 2]
    known = revisions.known_inputs(tables, middle)
    written = {r["file_path"]: r["modified_at"] for r in tables["archive_files"].collect()}
    start = dt.datetime.combine(middle, dt.time())
    for name in ("flux_samples", "report_lines"):
        paths = {r[0] for r in tables[name].select("file_path").distinct().collect()}
        kept = {r[0] for r in known[name].select("file_path").distinct().collect()}
        assert kept == {p for p in paths if (written[p] < start if p in written else name == "report_lines")}


VERSIONS = ["/a/x_v1-0-0.nc", "/a/x_v2-0-0.nc", "/a/x_v10-0-0.nc", "/a/y.nc", "/a/z_v1-0-0.nc", "/a/z_v2-0-0.nc"]


def test_latest_versions_are_ordered_by_number(spark):
    samples = spark.createDataFrame([(p,) for p in VERSIONS], "file_path string")
    archive = spark.createDataFrame([(p, ["flux"] if p != VERSIONS[-1] else ["xrsa_flux"]) for p in VERSIONS],
                                    "file_path string, variables array<string>")
    found = {tuple(r) for r in revisions.file_versions(samples, archive).collect()}
    assert found == {(VERSIONS[0], VERSIONS[2]), (VERSIONS[3],) * 2, (VERSIONS[4],) * 2}


def test_replaced_files_leave_nothing_behind(spark):
    tables = read_inputs(spark, _root())
    latest = revisions.file_versions(tables["flux_samples"], tables["archive_files"])
    samples = tables["flux_samples"].join(latest.select(F.col("latest").alias("file_path")), "file_path", "left_semi")
    want = training.build_training_table(flux.clean_series(samples, tables["archive_files"]),
                                         merged_catalogue(spark, _root()))
    assert _rows(revisions.replace_reprocessed_files(spark, _root()), want.columns) == _rows(want, want.columns)


def test_every_event_is_paired_or_alone(spark):
    reports, service = catalogue_inputs(spark, _root())
    found = pairing.match_events(reports, service).collect()
    both = [r for r in found if r["file_path"] is not None and r["row_no"] is not None]
    assert len(found) == reports.count() + service.count() - len(both) and both
    assert all(abs(r["offset_seconds"]) <= 300 for r in both)
