"""Checks of what was billed: were invoices delivered, is VAT right, are circuits
billed for every day once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billforge.functions.money import money
from billforge.functions.text import code
from billforge.operators.credits import ranked_notes
from billforge.operators.invoices import CLASS_COLUMNS, HEADER_COLUMNS, INVOICE_KEY, classified_charge_rows, invoice_headers
from billforge.operators.rentals import exempt_groups


def invoice_delivery_status(bills: DataFrame, requests: DataFrame, files: DataFrame, attachments: DataFrame) -> DataFrame:
    """How far each invoice got on its way to the customer: the requests for its
    reports, those whose file was rendered, and its stored documents.

    The last stage reached counts: stored, rendered, requested or just billed.
    Requests and documents are counted per invoice before they meet the bills, so a
    group that holds much of the data is not moved row by row."""
    invoices = (invoice_headers(bills.select(*HEADER_COLUMNS, "account_no", "bill_date")).where("product IS NOT NULL")
                .select(*INVOICE_KEY, F.trim("account_no").alias("account_no"), "bill_date",
                        F.trim("source_group_id").alias("_group"), F.trim("invoice_no").alias("_invoice")))
    closed = files.where(F.lower(F.trim("area")) == "closed").select(F.trim("file_name").alias("_file")).distinct()
    asked = (requests.where(~F.col("trial"))
             .select(F.trim("customer").alias("_group"), F.trim("invoice_no").alias("_invoice"), F.trim("file_name").alias("_name"))
             .join(closed, F.col("_name") == F.col("_file"), "left")
             .groupBy("_group", "_invoice").agg(F.count("*").alias("requests"), F.count("_file").alias("rendered")))
    stored = (attachments.where(F.lower(F.trim("kind")) == "report")
              .groupBy(F.trim("invoice_no").alias("_invoice")).agg(F.count("*").alias("stored")))
    counts = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("requests", "rendered", "stored")}
    stage = (F.when(F.col("stored") > 0, "stored").when(F.col("rendered") > 0, "rendered")
             .when(F.col("requests") > 0, "requested").otherwise("billed"))
    return (invoices.join(asked, ["_group", "_invoice"], "left").join(stored, "_invoice", "left").withColumns(counts)
            .select(*INVOICE_KEY, "account_no", "bill_date", *counts, stage.alias("stage")))


def with_rate(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Documents with the VAT ``rate`` in force when their ``bill_date`` began, 0 where
    none was.

    The rate table has a row for each change of the law; it is looked up as one
    array, newest rate first, so the documents are neither joined nor shuffled."""
    newest_first = F.sort_array(F.collect_list(F.struct("valid_from", "rate_id", "valid_to", "rate")), asc=False)
    start = F.col("bill_date").cast(rates.schema["valid_from"].dataType)
    in_force = F.filter("_rates", lambda r: (r["valid_from"] <= start) & (r["valid_to"].isNull() | (r["valid_to"] > start)))
    rate = F.coalesce(F.try_element_at(in_force, F.lit(1))["rate"], F.lit(0)).cast("decimal(6,3)")
    return documents.withColumn("_rates", rates.agg(newest_first).scalar()).withColumn("rate", rate).drop("_rates")


def vat_return(bills: DataFrame, rates: DataFrame, runs: DataFrame) -> DataFrame:
    """VAT charged and due by month and rate, over invoices and posted credit notes.

    VAT is due on each document at the rate of its day, rounded to the cent; groups
    exempt from VAT owe none.  ``wrong`` counts the documents charged another amount."""
    columns = ["source_group_id", "bill_date", "net", "vat"]
    invoices = invoice_headers(bills.select(*HEADER_COLUMNS, "bill_date", "net", "vat")).where("product IS NOT NULL")
    notes = ranked_notes(bills).where("status = 'POSTED' AND product IS NOT NULL")
    documents = invoices.select(*columns).unionByName(notes.select(*columns))
    exempt = exempt_groups(runs).where("vat_exempt").select("_group", "vat_exempt")
    rate = F.when(F.col("vat_exempt"), F.lit(0)).otherwise(F.col("rate")).cast("decimal(6,3)")
    charged = (with_rate(documents, rates).join(exempt, code("source_group_id") == F.col("_group"), "left")
               .select(F.trunc("bill_date", "month").alias("month"), rate.alias("rate"), "net",
                       money(F.coalesce("vat", F.lit(0))).alias("vat"))
               .withColumn("vat_due", money(F.round(F.col("net") * F.col("rate"), 2))))
    return charged.groupBy("month", "rate").agg(
        F.count("*").alias("documents"), money(F.sum("net")).alias("net"), money(F.sum("vat")).alias("vat"),
        money(F.sum("vat_due")).alias("vat_due"), money(F.sum("vat") - F.sum("vat_due")).alias("difference"),
        F.count_if(F.col("vat") != F.col("vat_due")).alias("wrong"))


def circuit_rental_gaps(bills: DataFrame, charges: DataFrame) -> DataFrame:
    """Days of each circuit that its rentals bill never, once or repeatedly.

    Starts and ends of rentals are summed by circuit and day first.  What is then
    read in order holds at most one row a day for a circuit, however often it was billed."""
    rentals = (classified_charge_rows(bills, charges.select(*CLASS_COLUMNS, "circuit_ref", "start_date", "stop_date"))
               .where("bucket = 'rental' AND charge_amount > 0 AND start_date <= stop_date AND trim(circuit_ref) <> ''")
               .select(code("circuit_ref").alias("circuit_ref"), "charge_amount", "start_date", F.date_add("stop_date", 1).alias("after")))
    nothing = F.lit(0).cast("decimal(18,2)")
    edges = F.array(F.struct(F.col("start_date").alias("day"), F.lit(1).alias("change"), F.col("charge_amount").alias("amount")),
                    F.struct(F.col("after").alias("day"), F.lit(-1).alias("change"), nothing.alias("amount")))
    days = (rentals.select("circuit_ref", F.inline(edges)).groupBy("circuit_ref", "day")
            .agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("started"), F.sum("amount").alias("amount")))
    in_order = Window.partitionBy("circuit_ref").orderBy("day")
    spans = (days.withColumn("open", F.sum("change").over(in_order))
             .withColumn("days", F.coalesce(F.datediff(F.lead("day").over(in_order), "day"), F.lit(0))))
    total = lambda condition: F.sum(F.when(condition, F.col("days")).otherwise(0)).cast("bigint")
    return spans.groupBy("circuit_ref").agg(
        F.sum("started").alias("rentals"), money(F.sum("amount")).alias("amount"), F.min("day").alias("first_day"),
        F.date_sub(F.max("day"), 1).alias("last_day"), total(F.col("open") > 0).alias("billed_days"),
        total(F.col("open") > 1).alias("repeated_days"), total(F.col("open") == 0).alias("gap_days"))
