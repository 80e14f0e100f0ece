"""Billing summaries and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billforge.functions.money import money
from billforge.functions.text import code
from billforge.operators.invoices import HEADER_COLUMNS, distinct_bills, invoice_headers, product_of


def group_period_billing(bills: DataFrame) -> DataFrame:
    """Monthly billed totals per group and product: invoices, net, VAT,
    gross and credit notes."""
    b = (distinct_bills(bills)
         .withColumn("product", F.coalesce(product_of("source_system"), F.lit("OTHER")))
         .withColumn("month", F.trunc("bill_date", "month"))
         .withColumn("_kind", code("doc_kind")))
    inv = F.col("_kind") == "INV"
    crn = F.col("_kind") == "CRN"
    return b.groupBy("source_group_id", "product", "month").agg(
        F.count_distinct(F.when(inv, F.col("invoice_no"))).alias("invoices"),
        money(F.sum(F.when(inv, F.col("net")))).alias("net"),
        money(F.sum(F.when(inv, F.col("vat")))).alias("vat"),
        money(F.sum(F.when(inv, F.col("total")))).alias("total"),
        F.count(F.when(crn, 1)).alias("credit_notes"),
        money(F.sum(F.when(crn, F.col("total")))).alias("credit_total"))


def approx_distinct_numbers(numbers: DataFrame, bills: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct billing numbers per group (HyperLogLog++, relative
    standard deviation ``rsd``)."""
    inv = (bills.filter(code("doc_kind") == "INV")
           .select("invoice_no", "source_group_id").distinct())
    n = numbers.select("invoice_no", F.trim("number").alias("number"))
    return (n.join(inv, "invoice_no", "inner")
            .groupBy("source_group_id")
            .agg(F.approx_count_distinct("number", rsd).alias("numbers"))
            .filter(F.col("numbers") > 0))


def charge_amount_quantiles(charges: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per charge kind
    (Greenwald-Khanna summaries merged across partitions)."""
    # The estimate depends on how the rows are spread, so they are aggregated with all their columns.
    latest = F.max_by(F.struct(*[c for c in charges.columns if c != "charge_id"]), "extracted_at")
    c = (charges.groupBy("charge_id").agg(latest.alias("_c")).select("_c.*").filter(F.col("amount").isNotNull())
         .withColumn("charge_kind", F.lower(F.trim("charge_kind"))))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (c.groupBy("charge_kind").agg(q.alias("_q"))
            .select("charge_kind", money(F.col("_q")[0]).alias("p50"),
                    money(F.col("_q")[1]).alias("p90"), money(F.col("_q")[2]).alias("p99")))


def account_bill_movement(bills: DataFrame) -> DataFrame:
    """Each account's billed net per product and month, and its change since
    the account's previous billed month.

    Months are summed before the window, which then holds one row for each
    month of an account.
    """
    invoices = invoice_headers(bills.select(*HEADER_COLUMNS, "account_no", "bill_date", "net")).where("product IS NOT NULL")
    months = (invoices.groupBy(F.trim("account_no").alias("account_no"), "product", F.trunc("bill_date", "month").alias("month"))
              .agg(F.count("*").alias("invoices"), money(F.sum("net")).alias("net")))
    earlier = Window.partitionBy("account_no", "product").orderBy("month")
    change = F.col("net") - F.col("previous_net")
    pct = F.when(F.col("previous_net") != 0, F.round(change * 100 / F.abs("previous_net"), 2))
    return (months.withColumn("previous_month", F.lag("month").over(earlier))
            .withColumn("previous_net", F.lag("net").over(earlier))
            .withColumn("change", money(change)).withColumn("change_pct", money(pct)))
