"""The consolidated ledger: invoices with buckets, discounts and balances,
credit-note adjustments, late bills and exceptions, for every run at once.

One pass covers all runs: run selection, the per-invoice rollup (the large
shuffle) and discounts are each worked out once and written, and then joined on
run and invoice keys.
Reloading a run replaces its slice, so a rerun leaves one copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billforge.functions.money import money
from billforge.functions.text import code
from billforge.operators import credits, discounts, runs as runs_op
from billforge.operators.invoices import (
    BUCKETS, CIRCUIT, INVOICE_KEY, ROLLUP_TOTALS, charges_total, distinct_bills, invoice_headers, invoice_rollup,
    product_of)
from billforge.session import kept

# Default status of each exception type; any other type is Unknown.
EXCEPTION_STATUS = {"E1": "OPEN", "E2": "OPEN", "E8": "OPEN"}
UNKNOWN_STATUS = "Unknown"

LOAD_FROM_DATABASE = "A"
LOAD_FROM_FILE = "T"

RUN_KEY = ["group_id", "product", "period"]


def late_invoices(runs: DataFrame, bills: DataFrame, selected: DataFrame | None = None) -> DataFrame:
    """Circuit bills dated before a quarterly run's period that no run has
    taken, each booked to the first quarterly circuit run after its date.
    ``selected`` are the runs' bills, if they are at hand."""
    taken = (selected if selected is not None else runs_op.select_period_bills(runs, bills, ["bill_id"])).select("bill_id").distinct()
    circuit = (distinct_bills(bills.filter((code("doc_kind") == "INV") & (product_of("source_system") == CIRCUIT)))
               .join(taken, "bill_id", "left_anti")
               .select("bill_id", "invoice_no", "account_no", "bill_date",
                       code("source_group_id").alias("_group"), "source_group_id"))
    quarterly = (runs_op.active_runs(runs)
                 .filter((code("product") == CIRCUIT) & (F.col("period_months") == 3))
                 .select("run_id", "period_start", code("source_group_id").alias("_group")))
    cand = circuit.join(quarterly, "_group").filter(F.col("bill_date") < F.col("period_start"))
    return (cand.groupBy("bill_id", "invoice_no", "account_no", "source_group_id")
            .agg(F.min_by("run_id", F.struct("period_start", "run_id")).alias("run_id")))


def ledger_invoices(runs: DataFrame, bills: DataFrame, charges: DataFrame, rules: DataFrame,
                    rates: DataFrame, as_of) -> DataFrame:
    """Ledger invoice rows for every active run: the run's new invoices and
    its late circuit bills, with all buckets, the discounts applied to them,
    and balances.  Status ``OPEN``, load method ``A``."""
    selected = kept(runs_op.select_period_bills(runs, bills, [*runs_op.SELECTED_COLUMNS, "account_no"]))
    sel = kept(runs_op.new_invoices(runs, bills, selected, ("run_id", "bill_id", *INVOICE_KEY, "account_no"))
               .withColumn("account_no", F.trim("account_no")))
    # Discounts count what this run takes, not what an earlier run took.
    fresh = kept(sel.drop("bill_id").dropDuplicates(["run_id", *INVOICE_KEY]))
    late = late_invoices(runs, bills, selected).select("run_id", "bill_id", "invoice_no", "source_group_id")
    taken = (sel.drop("account_no").withColumn("late", F.lit(False))
             .unionByName(late.withColumn("late", F.lit(True)))
             .select("run_id", *INVOICE_KEY, "late").dropDuplicates(["run_id", *INVOICE_KEY]))
    taken = kept(taken)
    # Only invoices that a run takes are summed.
    heads = kept(invoice_headers(bills).select(*INVOICE_KEY, "product", "account_no", "check_digit", "bill_date", "net", "vat", "total")
                 .join(taken, INVOICE_KEY, "left_semi"))
    circuits_only = heads.where(F.col("product").isNull() | (F.col("product") != CIRCUIT)).isEmpty()
    roll = kept(invoice_rollup(bills, charges, heads, keep_header=True, circuits_only=circuits_only))
    acc, lead = discounts.run_discounts(runs, bills, charges, rules, rates, as_of, fresh, roll)
    slots = kept(discounts.discount_slots(acc, lead))
    bal = discounts.account_balances(runs, bills, charges, slots, lead, fresh, roll).select(
        "run_id", *INVOICE_KEY, "group_discount", "net_balance", "vat_balance", "gross_balance")
    run_keys = runs.select("run_id", "group_id", code("product").alias("product_code"), "period",
                           "period_start", "period_end")
    zero = F.lit(0).cast("decimal(18,2)")
    out = (taken.join(roll, INVOICE_KEY).join(run_keys, "run_id")
           .join(bal, ["run_id", *INVOICE_KEY], "left"))
    # Late bills take no discounts: their balances are the header amounts.
    no_disc = F.col("late") | F.col("net_balance").isNull()
    return out.select(
        "run_id", "group_id", F.col("product_code").alias("product"), "period", *INVOICE_KEY, "account_no",
        "check_digit", F.col("bill_date").alias("billed"), "period_start", "period_end",
        F.lit("OPEN").alias("status"), F.lit(LOAD_FROM_DATABASE).alias("load_method"), "net", "vat", "total",
        F.when(no_disc, F.col("net")).otherwise(F.col("net_balance")).alias("net_balance"),
        F.when(no_disc, F.coalesce(F.col("vat"), zero)).otherwise(F.col("vat_balance")).alias("vat_balance"),
        F.when(no_disc, F.col("total")).otherwise(F.col("gross_balance")).alias("gross_balance"),
        *BUCKETS, *ROLLUP_TOTALS, zero.alias("adjustment"),
        F.when(no_disc, zero).otherwise(F.coalesce(F.col("group_discount"), zero)).alias("group_discount"),
        "late")


def credit_note_invoices(runs: DataFrame, bills: DataFrame) -> DataFrame:
    """Posted credit notes as ledger invoice rows of the run covering their
    date: zero header amounts, the note's amounts as balances and its net as
    the adjustment total."""
    posted = credits.post_credit_notes(bills).filter(F.col("status") == "POSTED")
    j = runs_op.run_of_note(posted, runs, "group_id", "period")
    zero = F.lit(0).cast("decimal(18,2)")
    return j.select("run_id", "group_id", "product", "period", "source_group_id",
                    F.col("docket_no").alias("invoice_no"), "account_no", "raised", zero.alias("net"),
                    money(F.coalesce("net", zero)).alias("net_balance"),
                    money(F.coalesce("vat", zero)).alias("vat_balance"),
                    money(F.coalesce("total", zero)).alias("gross_balance"),
                    money(F.coalesce("net", zero)).alias("adjustment"))


def ledger_exceptions(runs: DataFrame, bills: DataFrame, charges: DataFrame) -> DataFrame:
    """E1 (no voice bills for a run), E2 (credit note matching one already
    held, with equal gross) and E8 (header net differs from the charges)."""
    e1 = runs_op.missing_voice_bills(runs, bills).select(
        "run_id", F.lit(None).cast("string").alias("document_no"), F.lit(None).cast("string").alias("account_no"),
        F.lit(None).cast("decimal(18,2)").alias("amount_1"), F.lit(None).cast("decimal(18,2)").alias("amount_2"),
        F.lit("E1").alias("type"))
    sel = runs_op.select_period_bills(runs, bills, ["run_id", "source_group_id", "invoice_no"]).distinct()
    roll = invoice_rollup(bills, charges, keep_header=True)
    e8 = (sel.join(roll, INVOICE_KEY)
          .withColumn("_charges", charges_total(roll))
          .filter(F.col("net") != F.col("_charges"))
          .select("run_id", F.col("invoice_no").alias("document_no"), "account_no",
                  F.col("net").alias("amount_1"), F.col("_charges").alias("amount_2"), F.lit("E8").alias("type")))
    notes = credits.match_credit_notes(bills).filter(F.col("exception") == "E2")
    e2 = (runs_op.run_of_note(notes, runs)
          .select("run_id", F.col("docket_no").alias("document_no"), "account_no",
                  F.col("note_net").alias("amount_1"), F.col("matched_net").alias("amount_2"),
                  F.lit("E2").alias("type")))
    return e1.unionByName(e8).unionByName(e2)


def record_exceptions(found: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Give each raised exception its type's default status (else Unknown)
    and close earlier exceptions of the same run that are not raised again."""
    status = F.lit(UNKNOWN_STATUS)
    for t, s in reversed(list(EXCEPTION_STATUS.items())):
        status = F.when(F.col("type") == t, F.lit(s)).otherwise(status)
    raised = found.withColumn("status", status)
    if previous is None:
        return raised
    keys = ["run_id", "type", "document_no"]
    closed = (previous.join(raised.select(*keys), keys, "left_anti")
              .join(raised.select("run_id").distinct(), "run_id", "left_semi")
              .withColumn("status", F.lit("CLOSED")))
    return raised.unionByName(closed, allowMissingColumns=True)


def replace_slice(table: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Clear the slices ``rows`` covers (by ``keys``) from ``table`` and add
    ``rows``: reloading a slice leaves one copy, and an empty reload of a
    slice clears nothing else."""
    slices = rows.select(*keys).distinct()
    return table.join(slices, keys, "left_anti").unionByName(rows)
