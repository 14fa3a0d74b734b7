"""Report-line parsing rules, on lines made up for the test."""

import datetime as dt

from helioframe.sources import reports as rep

PATH = "/archive/raw/flare_catalogue/goes-xrs-report_2015.txt"

LINES = [
    ("31777150101 0100 0120 0110 C 12 G15", (dt.datetime(2015, 1, 10, 1, 10), "C")),
    ("31777151231 2300 2320 2310 N10W20 M1.5 G15", (dt.datetime(2015, 5, 3, 23, 10), "M1.5")),
    ("15 032 0100 0110 X2.0 G15", (dt.datetime(2015, 2, 1, 1, 10), "X2.0")),
    ("15 000 0100 0110 B1 G15", (dt.datetime(2014, 12, 31, 1, 10), "B1")),
    ("05 032 0100 0110 X2.0 G15", "not_data"),
    ("3177715 0100 0120 0110 C1 G15", "bad_date"),
    ("31777150101 0100 0120 2460 C1 G15", "bad_time"),
    ("31777150101 0100 0120 //// C1 G15", "bad_time"),
    ("31777150101 0100 0120 0110 C1", "few_tokens"),
    ("31777150101 0100 0120 0110 c1 G15", "no_class"),
    (" 31777150101 0100 0120 0110 X1.0 G15  ", (dt.datetime(2015, 1, 10, 1, 10), "X1.0")),
    ("", "not_data"),
    ("15 -9223372036854775808 0100 0110 A1 G15", "bad_date"),
    ("15 1_0 0100 0110 A1 G15", (dt.datetime(2015, 1, 10, 1, 10), "A1")),
]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string")


def test_line_rules(spark):
    df = _lines(spark, [(PATH, i, line) for i, (line, _) in enumerate(LINES)])
    events = {r["line_no"]: (r["datetime"], r["class"]) for r in rep.scan_noaa_reports(df).collect()}
    rejects = {r["line_no"]: r["reason"] for r in rep.noaa_line_rejects(df).collect()}
    for i, (_, expected) in enumerate(LINES):
        if isinstance(expected, str):
            assert rejects.get(i) == expected, (i, rejects.get(i))
            assert i not in events
        else:
            assert events.get(i) == expected, (i, events.get(i))
            assert i not in rejects


def test_file_selection_and_year(spark):
    rows = [
        ("/x/goes-xrs-report_2015.txt", 0, "15 032 0100 0110 X2.0 G15"),
        ("/x/goes-xrs-report_2015_input-ytd.txt", 0, "15 032 0100 0110 X2.0 G15"),
        ("/x/seldads_2015.txt", 0, "15 032 0100 0110 X2.0 G15"),
        ("/x/Modified/goes-xrs-report_2015.txt", 0, "15 032 0100 0110 X2.0 G15"),
        ("/x/goes-xrs-report_latest.txt", 0, "15 032 0100 0110 X2.0 G15"),
        ("/x/goes-xrs-report_2015.TXT", 0, "15 032 0100 0110 X2.0 G15"),
    ]
    df = _lines(spark, rows)
    assert [r["file_path"] for r in rep.scan_noaa_reports(df).collect()] == [rows[0][0]]
    rejects = rep.noaa_line_rejects(df).collect()
    assert [(r["file_path"], r["reason"]) for r in rejects] == [(rows[4][0], "no_year")]
    summary = {r["file_path"]: r for r in rep.report_file_summary(df).collect()}
    assert summary[rows[0][0]]["read"] and summary[rows[0][0]]["events"] == 1
    assert not summary[rows[4][0]]["read"] and summary[rows[4][0]]["rejected"] == 1
    assert summary[rows[1][0]]["events"] == 0 and summary[rows[1][0]]["rejected"] == 0


def test_yymmdd_mode(spark):
    rows = [(PATH, 0, "31777150101 0100 0120 0110 C1 G15"),
            (PATH, 1, "3177715013 0100 0120 0110 C1 G15"),
            (PATH, 2, "31777151301 0100 0120 0110 C1 G15"),
            (PATH, 3, "15 032 0100 0110 X2.0 G15")]
    got = {r["line_no"]: r["datetime"]
           for r in rep.scan_noaa_reports(_lines(spark, rows), date_mode="yymmdd").collect()}
    assert got == {0: dt.datetime(2015, 1, 1, 1, 10), 3: dt.datetime(2015, 2, 1, 1, 10)}


def test_repeated_lines_stay_repeated(spark):
    rows = [(PATH, 0, "15 032 0100 0110 X2.0 G15"), (PATH, 1, "15 032 0100 0110 X2.0 G15")]
    assert rep.scan_noaa_reports(_lines(spark, rows)).count() == 2


def test_empty_input_gives_typed_empty(spark):
    out = rep.scan_noaa_reports(_lines(spark, []))
    assert out.count() == 0
    assert dict(out.dtypes)["datetime"] == "timestamp_ntz"


def test_select_report_files(spark):
    rows = [("/a/goes-xrs-report_2021.txt",), ("/a/GOES-XRS-REPORT_2022.txt",),
            ("/a/goes-xrs-report_2021_Modified.txt",), ("/modified/goes-xrs-report_2021.txt",),
            ("/a/goes-xrs-report_latest.txt",), ("/a/notes-2022.txt",)]
    df = spark.createDataFrame(rows, "file_path string")
    got = {r["file_path"]: r["year"] for r in rep.select_report_files(df).collect()}
    assert got == {"/a/goes-xrs-report_2021.txt": 2021, "/a/GOES-XRS-REPORT_2022.txt": 2022,
                   "/a/goes-xrs-report_latest.txt": None}


def test_read_raw_report_files(spark, scratch):
    import os

    folder = os.path.join(scratch, "raw-reports")
    os.makedirs(folder)
    # Report text made up for the test: a header, a data line, a CRLF line and a final newline.
    with open(os.path.join(folder, "goes-xrs-report_2015.txt"), "w", newline="") as fh:
        fh.write(":Product: test\n15 032 0100 0110 X2.0 G15\r\n15 033 0100 0110 M1.0 G15\n")
    lines = rep.read_report_files(spark, folder)
    got = sorted((os.path.basename(r["file_path"]), r["line_no"], r["line"]) for r in lines.collect())
    assert got == [("goes-xrs-report_2015.txt", 0, ":Product: test"),
                   ("goes-xrs-report_2015.txt", 1, "15 032 0100 0110 X2.0 G15"),
                   ("goes-xrs-report_2015.txt", 2, "15 033 0100 0110 M1.0 G15")]
    events = rep.scan_noaa_reports(lines).collect()
    assert sorted(r["class"] for r in events) == ["M1.0", "X2.0"]


def test_only_the_final_line_break_is_dropped(spark, tmp_path):
    (tmp_path / "a_2015.txt").write_bytes(b"one\r\n\r\n")
    (tmp_path / "b_2015.txt").write_bytes(b"")
    (tmp_path / "c_2015.txt").write_bytes(b"\n\ntwo")
    got = sorted((r["file_path"][-10], r["line_no"], r["line"]) for r in rep.read_report_files(spark, str(tmp_path)).collect())
    assert got == [("a", 0, "one"), ("a", 1, ""), ("c", 0, ""), ("c", 1, ""), ("c", 2, "two")]
