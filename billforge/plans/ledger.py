"""Ledger jobs over the source extracts: classification, rollup,
reconciliation, the whole ledger load and the reports read from it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billforge.functions.text import code
from billforge.operators import discounts, invoice_file, ledger, ledger_store as stored, local_data, rentals, reports, runs, supplier
from billforge.operators import invoices as inv
from billforge.plans.billing import AS_OF
from billforge.plans.files import FILE_VAT_RATE
from billforge.session import kept, scratch_path
from billforge.sources.stored import StoredTables
from billforge.sources.tables import Tables


def classify_charges(spark: SparkSession, base: str) -> DataFrame:
    """Every source charge of an invoice with type code, bucket, rollup and amount."""
    t = Tables(spark, base)
    return inv.classify_charges(t.bills, t.source_charges)


def invoice_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Each invoice's charges summed into buckets and rollup totals."""
    t = Tables(spark, base)
    return inv.invoice_rollup(t.bills, t.source_charges)


def reconcile_invoices(spark: SparkSession, base: str) -> DataFrame:
    """Invoices whose header net disagrees with their charges (exception E8)."""
    t = Tables(spark, base)
    return inv.reconcile_invoices(t.bills, t.source_charges)


def _ledger(t: Tables, as_of: str, product: str | None = None) -> DataFrame:
    """The ledger of all runs, or of those that bill one product: a run takes
    only invoices of its own."""
    runs = t.billing_runs if product is None else t.billing_runs.where(code("product") == product)
    return ledger.ledger_invoices(runs, t.bills, t.source_charges, t.discount_rules, t.vat_rates, as_of)


def ledger_extract(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Whole ledger load: every active run's new and late invoices with
    buckets, discounts and balances, plus posted credit notes as adjustment
    rows."""
    t = Tables(spark, base)
    credits = ledger.credit_note_invoices(t.billing_runs, t.bills)
    return _ledger(t, as_of).unionByName(credits, allowMissingColumns=True)


def late_invoices(spark: SparkSession, base: str) -> DataFrame:
    """Earlier circuit bills booked into the quarterly run that follows them."""
    t = Tables(spark, base)
    return ledger.late_invoices(t.billing_runs, t.bills)


def record_exceptions(spark: SparkSession, base: str) -> DataFrame:
    """E1, E2 and E8 exceptions of every active run with their status."""
    t = Tables(spark, base)
    return ledger.record_exceptions(ledger.ledger_exceptions(t.billing_runs, t.bills, t.source_charges))


def replace_ledger_slice(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """A rerun of every run's load replaces that run's slice: the ledger after
    loading twice holds one copy of each invoice."""
    t = Tables(spark, base)
    first = _ledger(t, as_of)
    return ledger.replace_slice(first, kept(_ledger(t, as_of)), ["run_id"])


def load_ledger(t: Tables, store: StoredTables) -> None:
    """Load every active run, then every landed invoice file, into the stored
    ledger.  Runs and files loaded before are replaced, also by nothing."""
    for by, rows, slices in (
            ("billing runs", stored.database_load(t.billing_runs, t.bills, t.source_charges), stored.run_slices(t.billing_runs)),
            ("invoice files", stored.file_load(t.landed_lines, t.code_mappings, FILE_VAT_RATE), stored.file_slices(t.landed_lines))):
        store.load({table: (found, slices) for table, found in rows.items()}, by)


def ledger_store(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The stored ledger's invoices after loading the same input twice, which
    leaves one copy.  Without a folder the ledger starts empty."""
    store = StoredTables(spark, folder or scratch_path(spark, f"ledger-{uuid.uuid4().hex}"))
    for _ in range(2):
        load_ledger(Tables(spark, base), store)
    return store.read("invoices", stored.INVOICES)


def voice_consolidated(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Per voice ledger invoice: buckets, discounts and balances with local-data sort items."""
    t = Tables(spark, base)
    local = local_data.pivot_local_data(t.billing_runs, t.local_data_items)
    return reports.consolidated(_ledger(t, as_of, "VOICE"), "VOICE", local)


def circuit_consolidated(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Per circuit ledger invoice: buckets, discounts and balances with local-data sort items."""
    t = Tables(spark, base)
    local = local_data.pivot_local_data(t.billing_runs, t.local_data_items)
    return reports.consolidated(_ledger(t, as_of, "CIRCUIT"), "CIRCUIT", local)


def invoice_download(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Every ledger invoice with buckets, balances and five local-data items."""
    t = Tables(spark, base)
    local = local_data.pivot_local_data(t.billing_runs, t.local_data_items)
    return reports.invoice_download(_ledger(t, as_of), local)


def voice_discount_summary(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Three discount slots per voice account with values, rates and totals."""
    t = Tables(spark, base)
    rr = discounts.run_rules(t.billing_runs, t.discount_rules)
    taken = kept(discounts.run_invoices(t.billing_runs, t.bills))
    acc, lead = discounts.run_discounts(t.billing_runs, t.bills, t.source_charges, t.discount_rules, t.vat_rates, as_of, taken)
    slots = discounts.discount_slots(acc, lead)
    acc_rates = acc.join(rr.select("run_id", "rule_id", "rate_pct"), ["run_id", "rule_id"])
    return reports.discount_summary(acc_rates, slots, t.billing_runs)


def circuit_costs_by_direction(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Per circuit costs from the source charges (by direction) and from
    charges loaded out of fixed-width invoice files."""
    t = Tables(spark, base)
    rows = inv.classified_charge_rows(t.bills, t.source_charges)
    vat = rentals.rental_vat(t.bills, t.source_charges, t.billing_runs, runs.vat_milli_at(t.vat_rates, as_of),
                             classified=rows)
    directions = supplier.lookup(t.supplier_lookups, "circuit_direction", "circuit_ref", "target direction")
    source = reports.circuit_costs(rows, vat, directions)
    files = reports.file_circuit_costs(invoice_file.read_invoice_file(t.landed_lines, t.code_mappings),
                                       FILE_VAT_RATE)
    return source.unionByName(files.select(*source.columns)).withColumn("Inv_Date", F.col("Inv_Date"))
