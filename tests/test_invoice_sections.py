"""The data and dial-up feeds: numbering, and amounts that add up to the invoice."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from billforge.operators import feed, invoice_sections
from billforge.operators.invoices import INVOICE_KEY, VOICE, invoice_rollup
from billforge.sources.tables import Tables


def parsed(lines):
    at = lambda name: F.split("line", r"\|", -1)[feed.FEED_COLUMNS.index(name)]
    return lines.select("*", *[at(c).alias(c) for c in ("Line_Type", "Amount", "Description", "Source_Data_Name", "File_Record_Count")],
                        F.size(F.split("line", r"\|", -1)).alias("width"))


def amounts(rows, condition):
    return {(r.source_group_id, r.invoice_no): r.total for r in rows.where(condition).groupBy(*INVOICE_KEY).agg(
        F.sum(F.col("Amount").cast("decimal(18,2)")).alias("total")).collect()}


def check_numbers(rows):
    count = rows.groupBy(*INVOICE_KEY).agg(
        F.count("*").alias("n"), F.countDistinct("record_seq_no").alias("distinct"), F.max("record_seq_no").alias("last"),
        F.max("File_Record_Count").cast("int").alias("told"), F.countDistinct("file_no").alias("files"))
    assert count.count() > 0
    assert count.where("n <> distinct OR n <> last OR told <> n - 2 OR files <> 1").count() == 0
    assert rows.where("width <> 81").count() == 0


def expected(spark, base, product):
    """Invoices whose account is known, with their charges, net and VAT."""
    t = Tables(spark, base)
    accounts = {r.account_no.strip() for r in t.customer_accounts.select("account_no").collect()}
    rows = invoice_rollup(t.bills, t.source_charges, keep_header=True).where(F.col("product") == product).collect()
    return {(r.source_group_id, r.invoice_no): r for r in rows if r.account_no.strip() in accounts}


def test_an_accounts_records_are_sorted_as_one(spark):
    # A made-up account with two addresses and a bank, and one invoice of it.
    lines = "array<string>"
    account = spark.createDataFrame(
        [(1, "A1 ", "Made|Up", ["1 Road", " ", "Town"], None, ["2 Road"], ["Bank", "Town"], None)],
        f"account_id long, account_no string, account_name string, billing_address {lines}, alternate_address {lines}, "
        f"registered_address {lines}, main_bank {lines}, alternate_bank {lines}")
    for name in ("currency", "gl_name", "gl_code", "gl_customer_no", "billing_contact", "customer_contact", "tax_reference"):
        account = account.withColumn(name, F.lit("x"))
    account = account.withColumns({"effective_from": F.lit("2024-01-02").cast("date"), "bank_from": F.lit(None).cast("date")})
    header = spark.createDataFrame([("G1", "I1", "A1", VOICE)], "source_group_id string, invoice_no string, account_no string, product string")
    header = header.withColumns({"bill_date": F.lit("2024-02-03").cast("date"), "total": F.lit("1.20")})
    records = invoice_sections.frame_records(invoice_sections.known_invoices(header, account, VOICE), "2024-03-04 00:00:00")
    assert records.count() == 4
    numbered = feed.with_attributes(feed.sequence_feed_records(records, INVOICE_KEY)).withColumns({"billing_source": F.lit("VSRC"), "file_no": F.lit(1)})
    rows = feed.feed_record(numbered).orderBy("record_seq_no").collect()
    assert [r["shape"] for r in rows] == ["header", "account", "address", "address", "bank", "invoice_total", "trailer"]
    cells = [dict(zip(feed.FEED_COLUMNS, r.line.split("|"), strict=True)) for r in rows]
    assert all((c["Customer_Reference"], c["Account_Name"], c["Invoice_No"]) == ("G1", "A1", "I1") for c in cells[1:-1])
    assert (cells[1]["Record_Type"], cells[1]["Billing_Customer_Name"], cells[1]["Account_Effective_From"]) == ("Account", "Made Up", "2024-01-02 00:00:00.000")
    assert [cells[2][name] for name in ("Address_Type", "Address_Line_1", "Address_Line_2", "Address_Line_3")] == ["Billing", "1 Road", "Town", ""]
    assert (cells[3]["Address_Type"], cells[3]["Address_Line_1"]) == ("Registered", "2 Road")
    assert (cells[4]["Record_Type"], cells[4]["Bank_Name"], cells[4]["Bank_Address_Line_1"]) == ("Bank", "Bank", "Town")
    assert cells[-1]["File_Record_Count"] == "5"
