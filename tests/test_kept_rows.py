"""Rows that earlier rules lost: short supplier lines, notes of open runs, and
the names of many call files."""

import datetime as dt

from billforge.operators import runs, supplier


def test_short_supplier_lines_are_kept(spark):
    path = "inbound/supplier/AB-P01-1_20240105_0001.zip"
    lines = ["AB-P01-1|acc|site", "AB-P01-1|20240105|0001|1"]
    landed = spark.createDataFrame(
        [(i, path, "AB-P01-1_20240105_0001.csv", i + 1, line) for i, line in enumerate(lines)],
        "line_id long, file_path string, entry_name string, line_no long, line string")
    accepted = spark.createDataFrame([(path, True)], "file_path string, in_sequence boolean")
    rows = supplier.detail_charges(landed, accepted).collect()
    assert [(row.line_no, row.amount) for row in rows] == [(1, None)]


def test_a_note_is_booked_once_also_by_open_runs(spark):
    day = dt.date
    table = spark.createDataFrame(
        [(1, "G", "VOICE", day(2024, 1, 1), None, True), (2, "G", "VOICE", day(2024, 3, 1), None, True),
         (3, "G", "VOICE", day(2024, 2, 1), None, False)],
        "run_id long, source_group_id string, product string, period_start date, period_end date, active boolean")
    notes = spark.createDataFrame([("A", day(2024, 2, 20), "G", "VOICE"), ("B", day(2024, 9, 1), "G", "VOICE")],
                                  "docket_no string, raised date, source_group_id string, product string")
    booked = runs.run_of_note(notes, table).select("docket_no", "run_id").collect()
    assert sorted(map(tuple, booked)) == [("A", 1), ("B", 2)]
