"""Merges and streams touch only the days that a batch can reach, and end like the batch jobs."""

import datetime as dt
import glob
import random
import zlib

from helioframe.operators.series import minute_bins
from helioframe.plans import flux, training
from helioframe.plans.incremental import FluxTable, TrainingTable
from helioframe.streaming.jobs import TrainingStream

SAMPLES = ("file_path string, row_no long, time timestamp_ntz, platform string, xrsa_flux float, "
           "xrsb_flux float, xrsb float, flux float")
ARCHIVE = "file_path string, variables array<string>"
LINES = "file_path string, line_no long, line string"
EVENTS = ("row_no long, event_starttime string, event_peaktime string, event_endtime string, "
          "fl_goescls string, ar_noaanum long, event_coord1 double, event_coord2 double, event_id string, "
          "event_type string, obs_instrument string, event_channel string, frm_name string")
START = dt.datetime(2022, 1, 1)


def samples_of(seed, days=9):
    """Samples of two files a day with outages of minutes, hours and days; made up for the test."""
    rng = random.Random(seed)
    rows = []
    for day in range(days):
        if day in (3, 4):
            continue
        for half in range(2):
            path = f"/archive/{day}-{half}.nc"
            start, gone = day * 1440 + half * 720, 0
            for n in range(720 if day != 6 else 3):
                if rng.random() < 0.004:
                    gone = rng.choice([2, 8, 12, 200, 700])
                if gone > 0:
                    gone -= 1
                    continue
                value = rng.choice([1e-6, 2e-6, 5e-5, None])
                rows.append((path, n, START + dt.timedelta(minutes=start + n), "a", None, value, None, None))
    return rows


def event(n, time, letter):
    stamp = time.isoformat(timespec="seconds")
    return (n, stamp, stamp, stamp, f"{letter}1.0", 1, 0.0, 0.0, f"e{n}", "FL", "GOES", "x", "m")


def same(found, expected):
    columns = expected.columns
    assert sorted(map(str, found.select(*columns).collect())) == sorted(map(str, expected.collect()))


def days_written(table, since):
    files = {f for f in glob.glob(f"{table.path}/data/*/*/*.parquet")} - since
    return {int(f.split("/day=")[1].split("/")[0]) for f in files}


def test_merge_reads_and_writes_near_days_only(spark, tmp_path):
    rows = samples_of(1, 30)
    late = [r for r in rows if r[0] == "/archive/14-0.nc"]
    archive = spark.createDataFrame([(p, ["xrsb_flux"]) for p in {r[0] for r in rows}], ARCHIVE)
    old = spark.createDataFrame([r for r in rows if r not in late], SAMPLES)
    everything, increment = spark.createDataFrame(rows, SAMPLES), spark.createDataFrame(late, SAMPLES)
    catalogue = spark.createDataFrame([(START + dt.timedelta(days=14, hours=1), "M1.0")],
                                      "datetime timestamp_ntz, class string")
    series, table = FluxTable(str(tmp_path / "flux")), TrainingTable(str(tmp_path))
    series.create(old, archive)
    table.refresh(series, catalogue, {int(v) for v in series.table.values(spark)})
    before = {t: set(glob.glob(f"{t.path}/data/*/*/*.parquet")) for t in (series.bins, series.table, table.table)}
    first = (START - dt.datetime(1970, 1, 1)).days
    for _ in range(2):
        reached = series.merge(everything, archive, increment)
        table.refresh(series, catalogue, reached)
    assert reached <= {first + d for d in range(12, 18)}
    assert days_written(series.bins, before[series.bins]) == {first + 14}
    assert days_written(series.table, before[series.table]) <= {first + d for d in (13, 14, 15)}
    assert days_written(table.table, before[table.table]) <= {first + d for d in range(10, 20)}
    # Only the folders of the days asked for are looked at.
    files = series.read(spark, [first + 14]).inputFiles()
    assert files and all(f"day={first + 14}/" in f for f in files)
    same(series.read(spark), flux.clean_series(everything, archive))
    same(table.read(spark), training.build_training_table(flux.clean_series(everything, archive), catalogue))


def test_merges_by_platform(spark, tmp_path):
    rows = samples_of(3) + [(f"b{r[0]}", r[1], r[2], "b", *r[4:]) for r in samples_of(4) if r[2].day > 3]
    archive = spark.createDataFrame([(p, ["xrsb_flux"]) for p in {r[0] for r in rows}], ARCHIVE)
    table = FluxTable(str(tmp_path), ("platform",))
    everything = spark.createDataFrame(rows, SAMPLES)
    late = everything.filter("time between '2022-01-04' and '2022-01-06' or file_path like '%2-1.nc'")
    table.create(everything.exceptAll(late), archive)
    table.merge(everything, archive, late)
    same(table.read(spark), flux.clean_series(everything, archive, ["platform"]))
    bins = minute_bins(flux.valued_samples(everything, archive), ["platform"])
    assert table.read_bins(spark).count() == bins.count()


def test_training_rows_follow_all_inputs_in_any_order(spark, tmp_path, seed=5):
    rng = random.Random(seed)
    rows = samples_of(seed)
    events = [event(n, START + dt.timedelta(seconds=rng.randrange(9 * 86400)), rng.choice("BCMX"))
              for n in range(40)]
    events += [event(90, START - dt.timedelta(days=9), "X"), event(91, START + dt.timedelta(days=4), "X")]
    tables = {"flux_samples": (rows, SAMPLES),
              "archive_files": ([(p, ["xrsb_flux"]) for p in sorted({r[0] for r in rows})], ARCHIVE),
              "hek_events": (events, EVENTS), "report_lines": ([("/x.txt", 1, "header")], LINES)}
    frames = {name: spark.createDataFrame(*table) for name, table in tables.items()}
    folder = str(tmp_path / "job")
    batches = [(name, part) for name in tables for part in range(3 if name != "report_lines" else 1)]
    rng.shuffle(batches)
    for name, part in batches:
        data, schema = tables[name]
        chosen = data if name == "report_lines" else [r for r in data if zlib.crc32(str(r[0]).encode()) % 3 == part]
        inbox = tmp_path / "in" / name
        spark.createDataFrame(chosen, schema).coalesce(1).write.mode("append").parquet(str(inbox))
        # A new object each time: the job restarts from what it left in its folder.
        TrainingStream(folder, {n: f.schema for n, f in frames.items()}).run(spark, name, str(inbox))
    from helioframe.plans.catalogue import merge_catalogue, service_events
    from helioframe.sources import reports

    catalogue = merge_catalogue(reports.scan_noaa_reports(frames["report_lines"]),
                                service_events(frames["hek_events"]))
    series = flux.clean_series(frames["flux_samples"], frames["archive_files"])
    found = TrainingTable(folder).read(spark)
    assert found.filter("label > 0").count() > 100
    same(found, training.build_training_table(series, catalogue))
