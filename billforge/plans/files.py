"""Jobs over landed files: invoice files, supplier charge archives, rental
updates, transfer manifests and call workbooks."""

from __future__ import annotations

import uuid
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billforge.operators import calls, invoice_file, rental_file, supplier, transfer
from billforge.operators.documents import run_summary
from billforge.operators.runs import vat_milli_at
from billforge.plans.billing import AS_OF
from billforge.session import kept, scratch_path
from billforge.sources.stored import StoredTables
from billforge.sources.tables import Tables

# VAT rate applied to fixed-width invoice files when the caller gives none.
FILE_VAT_RATE = Decimal("0.200")


def check_invoice_file(spark: SparkSession, base: str) -> DataFrame:
    """Structure status and first error of each fixed-width invoice file."""
    return invoice_file.check_invoice_file(Tables(spark, base).landed_lines)


def read_invoice_file(spark: SparkSession, base: str) -> DataFrame:
    """Charge records of the loadable blocks of fixed-width invoice files."""
    t = Tables(spark, base)
    return invoice_file.read_invoice_file(t.landed_lines, t.code_mappings)


def file_invoice_totals(spark: SparkSession, base: str, vat_rate: Decimal = FILE_VAT_RATE) -> DataFrame:
    """Totals of each loadable, mapped invoice-file block."""
    t = Tables(spark, base)
    return invoice_file.file_invoice_totals(t.landed_lines, t.code_mappings, vat_rate)


def unmapped_file_blocks(spark: SparkSession, base: str) -> DataFrame:
    """Invoice-file blocks skipped because their account has no mapping."""
    t = Tables(spark, base)
    return invoice_file.unmapped_file_blocks(t.landed_lines, t.code_mappings)


def load_invoice_file(spark: SparkSession, base: str, vat_rate: Decimal = FILE_VAT_RATE) -> DataFrame:
    """Whole invoice-file load: ledger invoice rows of every loadable, mapped
    block, with the file totals as balances, load method ``T`` and status
    ``OPEN``; the invoice reference is ``prefix/MMyy`` of the period."""
    totals = file_invoice_totals(spark, base, vat_rate)
    return totals.select(
        "group_id", F.lit("CIRCUIT").alias("product"), "period", "file_path", "block_line_no",
        F.concat_ws("/", F.col("invoice_prefix"), F.date_format("period", "MMyy")).alias("invoice_reference"),
        F.col("invoice_ref").alias("invoice_no"), "account_no", "net", "vat", "gross",
        F.col("net").alias("net_balance"), F.col("vat").alias("vat_balance"),
        F.col("gross").alias("gross_balance"), "one_off", "recurring", "usage",
        F.lit("OPEN").alias("status"), F.lit("T").alias("load_method"))


def parse_charge_file_name(spark: SparkSession, base: str) -> DataFrame:
    """Name check of each supplier archive, split into ref, date and number."""
    return supplier.parse_charge_file_name(Tables(spark, base).landed_lines).drop("seq_text")


def validate_charge_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every line of correctly named supplier files, checked."""
    return supplier.validate_charge_lines(Tables(spark, base).landed_lines).select(
        "file_path", "line_no", "line_kind", "valid", "reason")


def accept_charge_files(spark: SparkSession, base: str) -> DataFrame:
    """Supplier files accepted or rejected whole."""
    return supplier.accept_charge_files(Tables(spark, base).landed_lines)


def check_file_sequence(spark: SparkSession, base: str) -> DataFrame:
    """Accepted supplier files in gap-free number order per service ref."""
    return supplier.check_file_sequence(Tables(spark, base).landed_lines)


def validate_rental_update(spark: SparkSession, base: str) -> DataFrame:
    """Each rental update file validated against its invoice."""
    t = Tables(spark, base)
    return rental_file.validate_rental_update(t.landed_lines, t.bills)


def reconcile_rentals(spark: SparkSession, base: str) -> DataFrame:
    """Rental files whose line total differs from the invoice's rentals."""
    t = Tables(spark, base)
    return rental_file.reconcile_rentals(t.landed_lines, t.bills, t.source_charges)


def rental_update(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Replacement rental lines, with VAT, for every clean rental file."""
    t = Tables(spark, base)
    return rental_file.rental_update(t.landed_lines, t.bills, t.source_charges, vat_milli_at(t.vat_rates, as_of))


def read_transfer_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Report rows of arrived transfer manifests with their control fields."""
    reports, _ = transfer.read_transfer_manifest(Tables(spark, base).landed_lines)
    return reports


def rejected_transfer_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines of transfer manifests that were not taken, with the reason."""
    _, rejected = transfer.read_transfer_manifest(Tables(spark, base).landed_lines)
    return rejected


def build_transfer_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Transfer manifest lines for completed non-trial report requests."""
    return transfer.build_transfer_manifest(Tables(spark, base).report_requests)


def select_call_rows(spark: SparkSession, base: str, expected: str = calls.DEFAULT_SHEET) -> DataFrame:
    """Call rows of acceptable call workbooks."""
    rows, _ = calls.select_call_rows(Tables(spark, base).call_sheets, expected)
    return rows.drop("amount_text")


def rejected_call_workbooks(spark: SparkSession, base: str, expected: str = calls.DEFAULT_SHEET) -> DataFrame:
    """Call workbooks that were not taken, with the reason."""
    _, rejected = calls.select_call_rows(Tables(spark, base).call_sheets, expected)
    return rejected


def to_call_records(spark: SparkSession, base: str, currency: str = calls.DEFAULT_CURRENCY) -> DataFrame:
    """Each kept call row as a 12-field CDR line."""
    rows, _ = calls.select_call_rows(Tables(spark, base).call_sheets)
    return calls.to_call_records(rows, currency)


def call_sheet_to_cdr(spark: SparkSession, base: str) -> DataFrame:
    """Whole call workbook job: one numbered CDR file per workbook with its
    header and trailer (lines keyed by file name and line order)."""
    rows, _ = calls.select_call_rows(Tables(spark, base).call_sheets)
    records = calls.to_call_records(rows)
    books = calls.numbered_workbooks(records)
    return calls.call_record_files(records, books)


def transfer_manifest_intake(spark: SparkSession, base: str) -> DataFrame:
    """Whole manifest intake: every control and report line of the arrived
    transfer manifests triaged into processed or suspense (rejected lines
    listed as ignored), with the item type of each report."""
    t = Tables(spark, base)
    ctl = transfer.triage_feed_controls(transfer.control_lines(t.landed_lines), t.billing_runs, t.bills)
    reports, rejects = transfer.read_transfer_manifest(t.landed_lines)
    stored = t.attachments.select("name")
    rep = transfer.triage_feed_reports(reports, stored, t.bills, ctl)
    return (ctl.select("file_path", "line_no", F.lit("control").alias("line_kind"), "invoice_no",
                       F.lit(None).cast("string").alias("item_type"), "status", "reason")
            .unionByName(rep.select("file_path", "line_no", F.lit("report").alias("line_kind"), "invoice_no",
                                    "item_type", "status", "reason"))
            .unionByName(rejects.select("file_path", "line_no", F.lit("other").alias("line_kind"),
                                        F.lit(None).cast("string").alias("invoice_no"),
                                        F.lit(None).cast("string").alias("item_type"),
                                        F.lit(transfer.IGNORED).alias("status"), "reason")))


def retry_suspense(spark: SparkSession, base: str) -> DataFrame:
    """Report lines with their status on arrival and after every later run:
    a report held for a missing invoice succeeds once a processed control
    brings the invoice."""
    t = Tables(spark, base)
    ctl = transfer.triage_feed_controls(transfer.control_lines(t.landed_lines), t.billing_runs, t.bills)
    reports, _ = transfer.read_transfer_manifest(t.landed_lines)
    arrivals = t.landed_lines.groupBy("file_path").agg(F.min("arrived_at").alias("arrived_at"))
    return transfer.retry_suspense(reports, arrivals, t.attachments.select("name"), t.bills, ctl)


def _register_store(spark: SparkSession, folder: str | None) -> StoredTables:
    return StoredTables(spark, folder or scratch_path(spark, f"register-{uuid.uuid4().hex}"))


def update_account_register(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Bring the stored account register up to date from all landed transfer
    manifests, and tell what became of each account.  Without a folder the register
    starts from the accounts table."""
    t = Tables(spark, base)
    accounts = t.customer_accounts.select("account_no", "account_name", "currency", "account_id")
    return transfer.stored_register(_register_store(spark, folder), "accounts", accounts, ["account_no"],
                                    lambda held: transfer.update_account_register(held, t.landed_lines))


def update_attachment_register(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The same for the register of invoice documents, which starts from the
    attachments table."""
    t = Tables(spark, base)
    documents = t.attachments.select("invoice_no", F.col("name").alias("file_name"), "tax_point", "location", "attachment_id")
    return transfer.stored_register(_register_store(spark, folder), "attachments", documents, ["invoice_no", "file_name"],
                                    lambda held: transfer.update_attachment_register(held, t.landed_lines))


def enrich_supplier_charges(spark: SparkSession, base: str) -> DataFrame:
    """Supplier charges with customer, product code and account, or the reason
    for rejecting them."""
    t = Tables(spark, base)
    look = lambda *names: supplier.lookup(t.supplier_lookups, *names)
    return supplier.enrich_supplier_charges(
        supplier.detail_charges(t.landed_lines), look("service_ref", "service_ref", "customer_id customer"),
        look("product_code", "charge_type", "customer_id customer", "target product_code"),
        look("site", "site", "target account_no").withColumn("account_no", F.trim("account_no")),
        t.customer_accounts.select(F.trim("account_no").alias("account_no")))


def apply_markup(spark: SparkSession, base: str, enriched: DataFrame | None = None) -> DataFrame:
    """Accepted supplier charges with their marked-up amount."""
    markups = supplier.lookup(Tables(spark, base).supplier_lookups, "markup", "product_code", "customer_id customer", "markup_pct percent")
    charges = enriched if enriched is not None else enrich_supplier_charges(spark, base)
    charges = charges.withColumn("product_code", F.upper(F.trim("product_code")))
    return supplier.apply_markup(charges, markups)


def summarise_supplier_charges(spark: SparkSession, base: str, marked: DataFrame | None = None) -> DataFrame:
    """Monthly charges per customer out of the marked-up supplier charges."""
    marked = marked if marked is not None else apply_markup(spark, base)
    return supplier.summarise_supplier_charges(marked, Tables(spark, base).billing_runs)


def supplier_charge_intake(spark: SparkSession, base: str) -> DataFrame:
    """Counts per outcome of supplier files, charges, mark-ups and summaries."""
    lines = Tables(spark, base).landed_lines
    # Each step is counted and feeds the next one, so it is written once.
    enriched = kept(enrich_supplier_charges(spark, base))
    marked = kept(apply_markup(spark, base, enriched))
    placed = supplier.check_file_sequence(lines).select("file_path", "in_sequence")
    files = supplier.accept_charge_files(lines).join(placed, "file_path", "left")
    file_status = F.when(~F.col("accepted"), F.lit("rejected")).when(F.col("in_sequence"), F.lit("loaded")).otherwise(F.lit("out of sequence"))
    outcome = lambda rows, kind, status: rows.select(F.lit(kind).alias("kind"), status.alias("status"))
    return run_summary(
        outcome(files, "file", file_status)
        .unionByName(outcome(enriched, "charge", F.coalesce("reason", F.lit("accepted"))))
        .unionByName(outcome(marked, "mark-up", F.col("markup_status")))
        .unionByName(outcome(summarise_supplier_charges(spark, base, marked), "summary", F.col("status"))))
