"""Retry lists from error lines, on small made-up rows with odd lines."""

from billforge.operators.documents import build_retry_list

REPORTS = [
    (2, "report", "live/b", "VB1_3_Summary.pdf"), (1, " Report", "archive/a", "VB1_03_Call Detail.pdf"),
    (3, "report", "live/c", "CB2_3_Summary.pdf"), (4, "report", "live/d", "badname.pdf"),
    (5, "report", "live/e", "CB9_x_Summary.pdf"), (6, "other", "live/f", "CB8_1_Summary.pdf"),
]
ERRORS = [
    (1, "errors/run1_error.txt", "Failed to render VB1_3"), (2, "errors/run1_error.txt", "Failed to render CB2_003  "),
    (3, "errors/run1_error.txt", "Failed CB2_99"), (4, "errors/run1_error.txt", "no reference on this line"),
    (5, "errors/run1_error.txt", None), (6, "run2_error.txt", "CB8_1"), (7, "run2_error.txt", "trailing underscore_"),
    (8, "run2_error.txt", "VB1_3 is not the last word"), (9, "run2_error.txt", "VB1_3"),
]


def test_retry_list_names_the_first_stored_report(spark):
    reports = spark.createDataFrame(REPORTS, "attachment_id long, kind string, location string, name string")
    errors = spark.createDataFrame(ERRORS, "error_id long, file_name string, line string")
    assert sorted(map(tuple, build_retry_list(errors, reports).collect())) == [
        (1, "lists/run1_list.txt", "VB1_03_Call_Detail.pdf,archive/a,VB1_3"),
        (2, "lists/run1_list.txt", "CB2_3_Summary.pdf,live/c,CB2_3"),
        (9, "run2_list.txt", "VB1_03_Call_Detail.pdf,archive/a,VB1_3")]
