"""Feed properties: every line has 81 fields, each invoice's records are
numbered 1..n without gaps, and the invoice total is numbered after the
account block but written last."""

import pytest
from pyspark.sql import functions as F

from billforge.operators import feed
from billforge.sources.tables import Tables


def test_total_numbered_after_account_written_last(spark):
    # Made-up records of one invoice: 4 account records and 2 section records.
    rows = ([("I1", "header", [0])] + [("I1", "account", [i]) for i in range(4)]
            + [("I1", "section", [i]) for i in range(2)] + [("I1", "total", [0]), ("I1", "trailer", [0])])
    df = spark.createDataFrame(rows, "inv string, block string, order array<int>").withColumn(
        "fields", F.create_map().cast("map<string,string>"))
    seq = feed.sequence_feed_records(df, ["inv"]).orderBy("write_order").collect()
    assert [r.record_seq_no for r in seq] == [1, 2, 3, 4, 5, 7, 8, 6, 9]
    trailer = [r for r in seq if r.block == "trailer"][0]
    assert trailer.fields["File_Record_Count"] == "7"


def test_pipes_in_values_do_not_shift_columns(spark):
    # A made-up description containing the separator.
    df = spark.createDataFrame([("VSRC", 1, 1, "invoice_line")], "billing_source string, file_no long, "
                               "record_seq_no long, shape string")
    df = df.withColumn("fields", feed.fields(Description=F.lit("a|b")))
    line = feed.feed_record(df).first().line
    parts = line.split("|")
    assert len(parts) == 81
    assert parts[feed.FEED_COLUMNS.index("Description")] == "a b"
    assert parts[:4] == ["VSRC", "1", "1", "Invoice"]


def test_more_records_get_more_tasks(spark):
    # Made-up records of one invoice; only the number expected is large.
    df = spark.createDataFrame([("I1", "header", [0]), ("I1", "trailer", [0])], "inv string, block string, order array<int>").withColumn(
        "fields", F.create_map().cast("map<string,string>"))
    numbered = feed.sequence_feed_records(df, ["inv"], expected=50 * feed.RECORDS_PER_TASK)
    assert numbered.rdd.getNumPartitions() == 50


def test_attributes_follow_their_record(spark):
    # Made-up records of one invoice; the first section record has two attributes.
    item = "array<struct<name:string,kind:string,value:string>>"
    rows = [("I1", "header", "header", [0], None), ("I1", "invoice_line", "section", [1], [("a", "S", "x"), ("b", "N", "2")]),
            ("I1", "invoice_line", "section", [2], []), ("I1", "invoice_total", "total", [0], None), ("I1", "trailer", "trailer", [0], None)]
    df = spark.createDataFrame(rows, f"inv string, shape string, block string, order array<int>, attributes {item}")
    made = feed.with_attributes(feed.sequence_feed_records(df.withColumn("fields", feed.fields(Invoice_No=F.col("inv"))), ["inv"]))
    lines = feed.feed_record(made.withColumns({"billing_source": F.lit("VSRC"), "file_no": F.lit(1)})).orderBy("write_order").collect()
    assert [(r["shape"], r.record_seq_no) for r in lines] == [
        ("header", 1), ("invoice_line", 3), ("attribute", 4), ("attribute", 5), ("invoice_line", 6), ("invoice_total", 2), ("trailer", 7)]
    cells = [dict(zip(feed.FEED_COLUMNS, r.line.split("|"), strict=True)) for r in lines]
    assert (cells[2]["Invoice_No"], cells[2]["String_Value"], cells[3]["Number_Value"]) == ("I1", "x", "2")
    assert cells[-1]["File_Record_Count"] == "5"
