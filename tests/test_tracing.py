"""Tracing labels to their events, on marks made up for the test."""

import datetime as dt

from helioframe.plans.tracing import catalogue_with_origin, first_strongest_mark


def at(minute: float) -> dt.datetime:
    return dt.datetime(2021, 5, 1, 23, 0) + dt.timedelta(minutes=minute)


def test_the_earliest_of_the_strongest_marks_counts(spark):
    rows = spark.createDataFrame([(at(m),) for m in range(0, 150)], "time timestamp_ntz")
    marks = [(at(70), 2, at(69.5)), (at(80), 3, at(80)), (at(81), 3, at(80)), (at(90), 1, at(89))]
    got = {r["time"]: (r["label"], r["marked_time"], r["datetime"]) for r in first_strongest_mark(
        rows, spark.createDataFrame(marks, "time timestamp_ntz, aligned long, aligned_from timestamp_ntz")
    ).collect()}
    want = {}
    for m in range(0, 150):
        ahead = [x for x in marks if at(m) <= x[0] < at(m + 60)]
        if ahead:
            best = min(ahead, key=lambda x: (-x[1], x[0]))
            want[at(m)] = (best[1], best[0], best[2])
    assert got == want


def test_the_kept_event_names_its_input_row(spark):
    reports = spark.createDataFrame(
        [("b.txt", 4, at(0), "C1"), ("a.txt", 9, at(0), "C2"), ("a.txt", 2, at(5), "B1")],
        "file_path string, line_no long, datetime timestamp_ntz, class string")
    service = spark.createDataFrame([(1, at(0), "C9"), (7, at(5), "M1"), (8, at(9), "")],
                                    "row_no long, datetime timestamp_ntz, class string")
    got = sorted(tuple(r) for r in catalogue_with_origin(reports, service).collect())
    assert got == [(at(0), "C2", "report", "a.txt", 9, None), (at(5), "M1", "hek", None, None, 7),
                   (at(9), "", "hek", None, None, 8)]
