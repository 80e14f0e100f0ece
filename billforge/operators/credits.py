"""Credit notes: adjustment rows, duplicate dockets and exception E2."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billforge.functions.text import code
from billforge.operators.invoices import CIRCUIT, VOICE, product_of

ADJUSTMENT = "PADJ"


NOTE_COLUMNS = ("source_system", "source_group_id", "bill_ref", "invoice_no", "account_no", "bill_date", "net", "vat", "total")


def credit_notes(bills: DataFrame) -> DataFrame:
    """Credit notes with their docket and product; of several copies the one
    extracted last."""
    latest = (bills.filter(code("doc_kind") == "CRN").groupBy("bill_id")
              .agg(F.max_by(F.struct(*NOTE_COLUMNS), "extracted_at").alias("note")))
    return (latest.select("bill_id", "note.*")
            .withColumn("product", product_of("source_system"))
            .withColumn("docket_no", F.trim("invoice_no")))


def ranked_notes(bills: DataFrame) -> DataFrame:
    """Credit notes with their status.

    Within each (group, product, docket) the earliest note (then lowest
    ``bill_id``) is POSTED and later ones are DUPLICATE.  A window partitioned
    by docket keeps each comparison local to the few notes sharing it.
    """
    notes = credit_notes(bills)
    w = Window.partitionBy("source_group_id", "product", "docket_no").orderBy("bill_date", "bill_id")
    return notes.withColumn("status", F.when(F.row_number().over(w) == 1, F.lit("POSTED")).otherwise(F.lit("DUPLICATE")))


def post_credit_notes(bills: DataFrame) -> DataFrame:
    """Turn credit notes into adjustment rows."""
    return ranked_notes(bills).select(
        "bill_id", "source_group_id", "product", "docket_no", "account_no",
        F.lit(ADJUSTMENT).alias("charge_type"), "status", F.col("bill_date").alias("raised"), "net", "vat", "total")


def _posted(bills: DataFrame, product: str) -> DataFrame:
    return ranked_notes(bills).where((F.col("status") == "POSTED") & (F.col("product") == product)).select(
        "bill_id", "source_group_id", F.col("bill_ref").alias("Bill_Period_Ref"), F.trim("account_no").alias("Source_Account_No"),
        F.lit(ADJUSTMENT).alias("Adjustment_Type"), F.col("bill_date").alias("Date_Raised"),
        F.col("docket_no").alias("Docket_Number"), "net")


def voice_adjustments(bills: DataFrame) -> DataFrame:
    """Posted voice notes: amounts below zero are credits, others adjustments."""
    zero = F.lit(0).cast("decimal(18,2)")
    credit = F.col("net") < 0
    return (_posted(bills, VOICE).withColumn("Credit_Amount", F.when(credit, F.col("net")).otherwise(zero))
            .withColumn("Adj_Amount", F.when(credit, zero).otherwise(F.col("net"))).drop("net"))


def circuit_adjustments(bills: DataFrame) -> DataFrame:
    """Posted circuit notes."""
    return _posted(bills, CIRCUIT).drop("Adjustment_Type").withColumnRenamed("net", "Net_Amount")


def match_credit_notes(bills: DataFrame, issued_discounts: DataFrame | None = None,
                       adjustments: DataFrame | None = None) -> DataFrame:
    """Match credit notes against discounts already issued, then against
    group adjustments already held, on (product, account, note number).

    A match is DUPLICATE; when its gross equals the note's gross the row also
    raises exception E2 carrying both net amounts.  Without earlier tables the
    notes are matched against the adjustments the same extract posts (an
    earlier note of the same docket).
    """
    notes = credit_notes(bills).select(
        "bill_id", "source_group_id", "product", "docket_no", F.trim("account_no").alias("account_no"),
        "bill_date", "net", "total")
    if adjustments is None:
        posted = post_credit_notes(bills).filter(F.col("status") == "POSTED")
        adjustments = posted.select(
            F.col("bill_id").alias("adj_bill_id"), "source_group_id", "product", "docket_no",
            F.trim("account_no").alias("account_no"), F.col("net").alias("adj_net"),
            F.col("total").alias("adj_gross"))
    keys = ["source_group_id", "product", "docket_no", "account_no"]
    m = notes.join(adjustments, keys, "left")
    if issued_discounts is not None:
        m = m.join(issued_discounts, keys, "left")
        prior_net = F.coalesce(F.col("disc_net"), F.col("adj_net"))
        prior_gross = F.coalesce(F.col("disc_gross"), F.col("adj_gross"))
    else:
        prior_net, prior_gross = F.col("adj_net"), F.col("adj_gross")
    matched = F.col("adj_bill_id").isNotNull() & (F.col("adj_bill_id") != F.col("bill_id"))
    return m.select(
        "bill_id", "source_group_id", "product", "docket_no", "account_no",
        F.when(matched, F.lit("DUPLICATE")).otherwise(F.lit("NEW")).alias("status"),
        F.when(matched & (prior_gross == F.col("total")), F.lit("E2")).alias("exception"),
        F.col("net").alias("note_net"), F.when(matched, prior_net).alias("matched_net"),
        F.col("bill_date").alias("raised"))
