"""What each billing run and each invoice file puts into the stored ledger.

A slice of the ledger is one run or one file.  Loading it replaces its invoices,
charges and adjustments together, and touches no other slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billforge.functions.text import code
from billforge.operators import credits, invoice_file, runs as runs_op
from billforge.operators.invoices import CIRCUIT, INVOICE_KEY, classify_charges
from billforge.operators.landed import folder_lines
from billforge.operators.ledger import LOAD_FROM_DATABASE, LOAD_FROM_FILE

INVOICE_COLUMNS = {
    "source_key": "string", "load_method": "string", "group_id": "bigint", "product": "string", "period": "date",
    "invoice_no": "string", "account_no": "string", "net": "decimal(18,2)", "vat": "decimal(18,5)",
    "total": "decimal(18,5)", "status": "string"}
INVOICES = ", ".join(f"{name} {kind}" for name, kind in INVOICE_COLUMNS.items())


def typed(rows: DataFrame) -> DataFrame:
    """Invoice rows in the ledger's columns and types, with their slice."""
    return rows.select("slice", *(F.col(name).cast(kind).alias(name) for name, kind in INVOICE_COLUMNS.items()))


def run_slices(runs: DataFrame) -> DataFrame:
    return runs_op.active_runs(runs).select(F.concat(F.lit("run/"), "run_id").alias("slice"))


def file_slices(lines: DataFrame) -> DataFrame:
    return folder_lines(lines, "invoice").select(F.concat(F.lit("file/"), "file_path").alias("slice")).distinct()


def run_invoices(runs: DataFrame, bills: DataFrame) -> DataFrame:
    """The new invoices of every active run, by the bill's latest extract."""
    latest = (bills.groupBy("bill_id").agg(F.max_by(F.struct("source_group_id", "account_no", "net", "vat", "total"), "extracted_at").alias("b"))
              .select("bill_id", "b.*"))
    own = runs.select("run_id", "group_id", code("product").alias("product"), "period")
    return (runs_op.new_invoices(runs, bills).join(latest, "bill_id").join(own, "run_id")
            .withColumn("slice", F.concat(F.lit("run/"), "run_id")).withColumn("source_key", F.concat_ws("/", "run_id", "bill_id")))


def database_load(runs: DataFrame, bills: DataFrame, charges: DataFrame) -> dict[str, DataFrame]:
    """Invoices, charges and adjustments of every active run."""
    taken = run_invoices(runs, bills)
    invoices = taken.select("*", F.lit(LOAD_FROM_DATABASE).alias("load_method"), F.lit("OPEN").alias("status")).withColumns(
        {name: F.trim(name) for name in ("invoice_no", "account_no")})
    lines = (classify_charges(bills, charges).join(taken.select("slice", "source_key", *INVOICE_KEY), INVOICE_KEY)
             .select("slice", "source_key", F.col("charge_id").cast("string").alias("line_key"), "type_code", F.col("amount").cast("decimal(18,2)").alias("amount")))
    posted = credits.post_credit_notes(bills).where("status = 'POSTED'")
    notes = runs_op.run_of_note(posted, runs).select(
        F.concat(F.lit("run/"), "run_id").alias("slice"), F.concat_ws("/", "run_id", "bill_id").alias("source_key"),
        "docket_no", F.trim("account_no").alias("account_no"), "raised", "net", "vat", "total")
    return {"invoices": typed(invoices), "charges": lines, "adjustments": notes}


def file_load(lines: DataFrame, mappings: DataFrame, vat_rate) -> dict[str, DataFrame]:
    """Invoices and charges of every landed invoice file."""
    in_file = lambda rows: rows.withColumn("slice", F.concat(F.lit("file/"), "file_path"))
    blocks = in_file(invoice_file.file_invoice_totals(lines, mappings, vat_rate)).select(
        "*", F.concat_ws("/", "file_path", "block_line_no").alias("source_key"), F.lit(LOAD_FROM_FILE).alias("load_method"),
        F.lit(CIRCUIT).alias("product"), F.col("invoice_ref").alias("invoice_no"), F.col("gross").alias("total"), F.lit("OPEN").alias("status"))
    charges = in_file(invoice_file.block_charges(lines, mappings)).join(blocks.select("source_key"), "source_key", "left_semi").select(
        "slice", "source_key", F.col("line_no").cast("string").alias("line_key"), F.col("charge_code").alias("type_code"), "amount")
    return {"invoices": typed(blocks), "charges": charges}
