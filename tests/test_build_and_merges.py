"""Full build, restarts, incremental merges and streaming, against the batch jobs."""

import os

import pyarrow.parquet as pq

from helioframe.plans import catalogue, flux, incremental, training
from helioframe.streaming import jobs

from .conftest import data_dir


def _root(size="sf0.01"):
    return os.path.join(data_dir(), size)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upserts_match_rebuild(spark):
    _same(incremental.upsert_clean_flux(spark, _root()), flux.clean_flux(spark, _root()))
    _same(incremental.upsert_catalogue(spark, _root()), catalogue.combine_catalogues(spark, _root()))


def test_upsert_twice_changes_nothing(spark, scratch):
    from pyspark.sql import functions as F

    samples = spark.read.parquet(os.path.join(_root(), "flux_samples.parquet"))
    archive = spark.read.parquet(os.path.join(_root(), "archive_files.parquet"))
    late = archive.filter(F.col("modified_at") >= F.lit("2022-04-20").cast("timestamp_ntz"))
    old = samples.join(late.select("file_path"), "file_path", "left_anti")
    table = incremental.FluxTable(os.path.join(scratch, "twice"))
    table.create(old, archive)
    increment = samples.join(late.select("file_path"), "file_path", "left_semi")
    table.merge(samples, archive, increment)
    once = table.read(spark).collect()
    table.merge(samples, archive, increment)
    assert sorted(table.read(spark).collect()) == sorted(once)
    _same(table.read(spark), flux.clean_flux(spark, _root()))


def _split_table(src, folder, parts):
    """Write the rows of one Parquet table as ``parts`` files in shuffled order."""
    t = pq.read_table(src)
    import numpy as np

    order = np.random.default_rng(7).permutation(t.num_rows)
    t = t.take(order)
    os.makedirs(folder, exist_ok=True)
    step = (t.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


def test_stream_flux_in_shuffled_batches_with_restart(spark, scratch):
    src = os.path.join(_root(), "flux_samples.parquet")
    inbox = os.path.join(scratch, "inbox-flux")
    _split_table(src, os.path.join(scratch, "all-flux"), 6)
    os.makedirs(inbox)
    files = sorted(os.listdir(os.path.join(scratch, "all-flux")))
    archive = spark.read.parquet(os.path.join(_root(), "archive_files.parquet"))
    job = jobs.FluxStream(os.path.join(scratch, "stream-flux"), archive)
    schema = spark.read.parquet(src).schema
    for batch in (files[:3], files[3:]):
        for f in batch:
            os.link(os.path.join(scratch, "all-flux", f), os.path.join(inbox, f))
        job.run(spark, inbox, schema, max_files=1)
    _same(job.table.read(spark), flux.clean_flux(spark, _root()))


def test_results_do_not_depend_on_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    utc = sorted(flux.clean_flux(spark, _root("sf0.001")).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = sorted(flux.clean_flux(spark, _root("sf0.001")).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert other == utc


def test_partitioned_export_reads_back_by_month(spark, scratch):
    target = os.path.join(scratch, "export")
    rows = training.export_training_table_partitioned(spark, _root(), target)
    _same(rows, training.partitioned_training_rows(training.features_labels(spark, _root())))
    one = rows.select("year", "month").distinct().orderBy("year", "month").first()
    part = spark.read.parquet(os.path.join(target, f"year={one['year']}", f"month={one['month']}"))
    expected = rows.filter((rows.year == one["year"]) & (rows.month == one["month"]))
    assert part.count() == expected.count()


def test_quarantine_tables(spark, scratch):
    from helioframe.sources import hek, reports
    from helioframe.sources.tables import read_table

    lines = read_table(spark, _root(), "report_lines")
    q = os.path.join(scratch, "q-lines")
    events = reports.quarantine_report_lines(lines, q)
    assert spark.read.parquet(q).count() == reports.noaa_line_rejects(lines).count()
    assert events.count() == reports.scan_noaa_reports(lines).count()
    h = read_table(spark, _root(), "hek_events")
    qh = os.path.join(scratch, "q-hek")
    valid = hek.quarantine_hek_rows(h, qh)
    assert spark.read.parquet(qh).count() + valid.count() == h.count()
