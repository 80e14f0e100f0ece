"""Rental update files: tab-separated rental detail for one invoice.

Line 1 names the invoice, line 2 holds headings, and every later line is a
rental charge: 0 account, 1 number, 7 quantity, 8 description, 9 start,
10 end (``dd/MM/yyyy``), 11 amount.  One account mismatch blocks the whole
file; a total that differs from the invoice's rentals only warns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billforge.functions.money import div, from_units, to_units
from billforge.functions.text import code
from billforge.operators.invoices import invoice_rollup
from billforge.operators.landed import folder_lines

NO_INVOICE_LINE = "no invoice line"
UNKNOWN_INVOICE = "unknown invoice"
ACCOUNT_MISMATCH = "account mismatch"


def rental_lines(lines: DataFrame) -> DataFrame:
    """Rental-file lines with their cells."""
    return folder_lines(lines, "rental").withColumn("cells", F.split("line", "\t", -1))


def _invoice_accounts(bills: DataFrame) -> DataFrame:
    """Invoice number → account of its latest extracted header."""
    inv = bills.filter(code("doc_kind") == "INV")
    return inv.groupBy("invoice_no").agg(
        F.max_by(F.trim("account_no"), F.struct("extracted_at", "bill_id")).alias("invoice_account"))


def rental_files(lines: DataFrame) -> DataFrame:
    """One row per rental file: its invoice number, whether line 1 names an
    invoice, and its charge-line count."""
    rl = rental_lines(lines)
    first_cell = F.trim(F.col("cells").getItem(0))
    token = F.element_at(F.split(first_cell, "[ :]+", -1), -1)
    per_file = rl.groupBy("file_path").agg(
        F.max(F.when(F.col("line_no") == 1, token)).alias("invoice_no"),
        F.max(F.when(F.col("line_no") == 1, F.lower(F.col("line")).startswith("inv").cast("int"))).alias("_inv"),
        F.count(F.when(F.col("line_no") >= 3, 1)).alias("charge_lines"))
    return per_file.withColumn("has_invoice_line", F.coalesce(F.col("_inv") == 1, F.lit(False))).drop("_inv")


def charge_lines(lines: DataFrame) -> DataFrame:
    """Charge lines (line 3 on) with typed cells; a 7-character account
    gains its leading zero."""
    rl = rental_lines(lines).filter(F.col("line_no") >= 3)

    def cell(i: int) -> F.Column:
        return F.try_element_at(F.col("cells"), F.lit(i + 1))

    acct = F.trim(cell(0))
    return rl.select(
        "file_path", "line_no",
        F.when(F.length(acct) == 7, F.concat(F.lit("0"), acct)).otherwise(acct).alias("account_no"),
        F.trim(cell(1)).alias("number"), F.trim(cell(7)).try_cast("bigint").alias("quantity"),
        F.trim(cell(8)).alias("description"),
        F.to_date(F.expr("try_to_timestamp(trim(try_element_at(cells, 10)), 'dd/MM/yyyy')")).alias("start_date"),
        F.to_date(F.expr("try_to_timestamp(trim(try_element_at(cells, 11)), 'dd/MM/yyyy')")).alias("end_date"),
        F.trim(cell(11)).try_cast("decimal(18,2)").alias("amount"))


def validate_rental_update(lines: DataFrame, bills: DataFrame) -> DataFrame:
    """Each rental file against its invoice: CLEAN, or BLOCKED with the first
    reason (no invoice line, unknown invoice, account mismatch)."""
    files = rental_files(lines)
    accounts = _invoice_accounts(bills)
    mism = (charge_lines(lines).join(files.select("file_path", "invoice_no"), "file_path")
            .join(accounts, "invoice_no", "left")
            .groupBy("file_path")
            .agg(F.max((~F.coalesce(F.col("account_no").startswith(F.col("invoice_account")), F.lit(False)))
                       .cast("int")).alias("_mismatch")))
    out = files.join(accounts, "invoice_no", "left").join(mism, "file_path", "left")
    reason = (F.when(~F.col("has_invoice_line"), F.lit(NO_INVOICE_LINE))
              .when(F.col("invoice_account").isNull(), F.lit(UNKNOWN_INVOICE))
              .when(F.coalesce(F.col("_mismatch"), F.lit(0)) == 1, F.lit(ACCOUNT_MISMATCH)))
    return out.select("file_path", "invoice_no",
                      F.when(reason.isNull(), F.lit("CLEAN")).otherwise(F.lit("BLOCKED")).alias("status"),
                      reason.alias("reason"), F.col("charge_lines").cast("bigint").alias("charge_lines"))


def reconcile_rentals(lines: DataFrame, bills: DataFrame, charges: DataFrame) -> DataFrame:
    """Warn where a file's line total and its invoice's rental bucket differ
    by a cent or more.  It never blocks the update."""
    files = rental_files(lines)
    known = bills.filter(code("doc_kind") == "INV").select("invoice_no").distinct()
    totals = (rental_lines(lines).filter(F.col("line_no") >= 3)
              .groupBy("file_path")
              .agg(F.sum(F.coalesce(F.expr("try_cast(trim(try_element_at(cells, 12)) AS decimal(18,2))"),
                                    F.lit(0).cast("decimal(18,2)"))).alias("_total")))
    rentals = (invoice_rollup(bills, charges).groupBy("invoice_no")
               .agg(F.sum("rental").alias("_rental")))
    out = (files.join(known, "invoice_no", "left_semi")
           .join(totals, "file_path", "left").join(rentals, "invoice_no", "left"))
    lines_total = F.coalesce(F.col("_total"), F.lit(0)).cast("decimal(18,2)")
    invoice_rental = F.coalesce(F.col("_rental"), F.lit(0)).cast("decimal(18,2)")
    diff = (lines_total - invoice_rental).cast("decimal(18,2)")
    return out.select("file_path", "invoice_no", lines_total.alias("lines_total"),
                      invoice_rental.alias("invoice_rental"), diff.alias("difference"),
                      (F.abs(diff) >= F.lit(0.01)).alias("warning"))


def rental_update(lines: DataFrame, bills: DataFrame, charges: DataFrame, vat_milli,
                  update: bool = True) -> DataFrame:
    """Replacement ``VREN`` charge rows for every CLEAN file's invoice, with
    VAT in thousandths (``net × v div 100``).  In check mode no rows are
    produced; the validation and warnings are the result."""
    status = validate_rental_update(lines, bills).filter(F.col("status") == "CLEAN")
    if not update:
        return status.limit(0)
    heads = (bills.filter(code("doc_kind") == "INV")
             .groupBy("invoice_no")
             .agg(F.max_by(F.struct("source_group_id", "account_no"),
                           F.struct("extracted_at", "bill_id")).alias("h")))
    rows = (charge_lines(lines).join(status.select("file_path", "invoice_no"), "file_path")
            .join(heads, "invoice_no"))
    net_u = to_units(F.coalesce(F.col("amount"), F.lit(0)), 2)
    vat_u = div(net_u * vat_milli, 100)
    return rows.select(
        F.col("h.source_group_id").alias("source_group_id"), "invoice_no",
        F.col("h.account_no").alias("account_no"), F.lit("VREN").alias("type_code"),
        "file_path", "line_no", "number", "quantity", "description", "start_date", "end_date",
        F.col("amount").alias("net"), from_units(vat_u, 3).alias("vat"),
        from_units(net_u * 10 + vat_u, 3).alias("total"))
