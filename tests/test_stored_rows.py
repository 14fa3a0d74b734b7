"""Space that intermediate rows take, and joins and parsing that they save."""

import os

from pyspark.sql import functions as F

from helioframe.plans.flux import clean_series
from helioframe.session import materialize
from helioframe.sources.reports import scan_noaa_reports
from helioframe.sources.sensors import with_measure

SAMPLES = "file_path string, row_no long, time timestamp_ntz, platform string, xrsb_flux float, xrsb float, flux float"


def _bytes_below(folder: str) -> int:
    folder = folder.removeprefix("file:")
    return sum(os.path.getsize(os.path.join(d, name)) for d, _, names in os.walk(folder) for name in names)


def test_minutes_of_a_series_take_little_space(spark):
    minutes = 50_000
    samples = spark.range(minutes).select(
        F.lit("/a/p1.nc").alias("file_path"), F.col("id").alias("row_no"),
        F.timestamp_add("MINUTE", F.col("id"), F.lit("2021-01-01").cast("timestamp_ntz")).alias("time"),
        F.lit("p1").alias("platform"), (1e-7 * (1 + F.col("id") % 9)).cast("float").alias("xrsb_flux"),
        F.lit(None).cast("float").alias("xrsb"), F.lit(None).cast("float").alias("flux"))
    listing = spark.createDataFrame([("/a/p1.nc", ["xrsb_flux"])], "file_path string, variables array<string>")
    materialize(spark.range(1))
    folders = {spark.sparkContext.getCheckpointDir(), spark.conf.get("spark.checkpoint.dir")}
    before = sum(map(_bytes_below, folders))
    assert clean_series(samples, listing, ["platform"]).count() == minutes
    assert sum(map(_bytes_below, folders)) - before < 20 * minutes * len(folders)


def test_samples_that_name_their_measure_need_no_listing(spark):
    rows = [("a.nc", 0, None, "p", 1.0, 2.0, None, "xrsb"), ("b.nc", 0, None, "p", 1.0, None, None, None)]
    samples = spark.createDataFrame(rows, SAMPLES + ", measure string")
    nothing = spark.createDataFrame([], "file_path string, variables array<string>")
    assert [(r["file_path"], r["flux"]) for r in with_measure(samples, nothing).collect()] == [("a.nc", 2.0)]
    assert with_measure(samples, nothing, how="left").count() == 2


def test_filters_on_report_events_do_not_repeat_the_parsing(spark):
    lines = spark.createDataFrame([("/r/goes-xrs-report_2015.txt", 0, "15 032 0100 0110 X2.0 G15")],
                                  "file_path string, line_no long, line string").repartition(1)
    events = scan_noaa_reports(lines)
    assert [(str(r["datetime"]), r["class"]) for r in events.collect()] == [("2015-02-01 01:10:00", "X2.0")]
    plan = events._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(") == 1
