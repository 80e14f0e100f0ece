"""Jobs over stored documents and report requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billforge.operators import documents, exports, requests
from billforge.operators.invoices import classify_charges
from billforge.plans.billing import AS_OF
from billforge.sources.tables import Tables

# Export selection used when the caller gives none: one billing source over
# the whole span of the tables.
EXPORT_SOURCE = "MMS"
EXPORT_START = "2023-01-01"
EXPORT_END = "2024-12-31"
ARCHIVE_ROOT = "/archive"
LIVE_ROOT = "/live"
EXPORT_ROOT = "/export"
# Days a completed trial report is kept before it is archived.
TRIAL_DAYS = 30


def parse_document_names(spark: SparkSession, base: str) -> DataFrame:
    """Kind, invoice, account and date parsed from each stored name."""
    return documents.parse_document_names(Tables(spark, base).attachments)


def select_attachments(spark: SparkSession, base: str, source: str = EXPORT_SOURCE,
                       start: str = EXPORT_START, end: str = EXPORT_END) -> DataFrame:
    """A source's attachments in a date range, by manifest section."""
    return documents.select_attachments(Tables(spark, base).attachments, source, start, end).select(
        "attachment_id", "section", "account_no", "invoice_no", "location", "name")


def source_codes(spark: SparkSession, base: str) -> DataFrame:
    """Each attachment's billing source with its short and downstream codes."""
    a = Tables(spark, base).attachments.select("attachment_id", "source", "account_no")
    return documents.source_codes(a)


def classify_report_type(spark: SparkSession, base: str) -> DataFrame:
    """Each report request's display type from its report name."""
    r = Tables(spark, base).report_requests.select("request_id", "report_name")
    return documents.classify_report_type(r)


def locate_attachments(spark: SparkSession, base: str) -> DataFrame:
    """Storage path of each selected attachment under the archive or live root."""
    sel = documents.select_attachments(Tables(spark, base).attachments, EXPORT_SOURCE, EXPORT_START, EXPORT_END)
    located, _ = documents.locate_attachments(sel, ARCHIVE_ROOT, LIVE_ROOT)
    return located.select("attachment_id", "location", "source_path")


def export_file_names(spark: SparkSession, base: str) -> DataFrame:
    """A unique export name for each selected attachment."""
    sel = documents.select_attachments(Tables(spark, base).attachments, EXPORT_SOURCE, EXPORT_START, EXPORT_END)
    return documents.export_file_names(sel).select(
        "attachment_id", "name", "target_name", "export_invoice_no", "clash")


def export_manifest(spark: SparkSession, base: str) -> DataFrame:
    """The export manifest lines of the selected attachments."""
    sel = documents.select_attachments(Tables(spark, base).attachments, EXPORT_SOURCE, EXPORT_START, EXPORT_END)
    return documents.export_manifest(documents.export_file_names(sel))


def attachment_export(spark: SparkSession, base: str) -> DataFrame:
    """Whole attachment export plan: every selected attachment with its
    source path, target name and manifest section (the copy itself is
    ``deliver_documents``)."""
    sel = documents.select_attachments(Tables(spark, base).attachments, EXPORT_SOURCE, EXPORT_START, EXPORT_END)
    located, _ = documents.locate_attachments(sel, ARCHIVE_ROOT, LIVE_ROOT)
    named = documents.export_file_names(located)
    return named.select("attachment_id", "section", "source_path",
                        F.concat(F.lit(EXPORT_ROOT + "/"), F.col("target_name")).alias("target_path"),
                        "target_name", "export_invoice_no", "clash")


def run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Counts of stored documents per kind and outcome (registered or
    rejected as invalid), with totals."""
    parsed = documents.parse_document_names(Tables(spark, base).attachments)
    outcomes = parsed.withColumn(
        "status", F.when(F.col("kind") == "invalid", F.lit("rejected")).otherwise(F.lit("loaded")))
    return documents.run_summary(outcomes)


def route_report_requests(spark: SparkSession, base: str) -> DataFrame:
    """Requested reports routed to a report, parameters, format and area."""
    return requests.route_report_requests(Tables(spark, base).report_requests)


def complete_report_requests(spark: SparkSession, base: str) -> DataFrame:
    """In-progress requests completed or failed by whether their file exists."""
    t = Tables(spark, base)
    return requests.complete_report_requests(t.report_requests, t.report_files)


def expire_trial_reports(spark: SparkSession, base: str, days: int = TRIAL_DAYS, as_of: str = AS_OF) -> DataFrame:
    """Completed trial reports older than ``days`` archived, missing files failed."""
    t = Tables(spark, base)
    return requests.expire_trial_reports(t.report_requests, t.report_files, days, as_of)


def register_dropped_documents(spark: SparkSession, base: str) -> DataFrame:
    """Dropped invoice PDFs and CDR archives registered against accounts and
    invoices, misses rejected."""
    t = Tables(spark, base)
    docs = documents.parse_document_names(t.attachments)
    return documents.register_dropped_documents(docs, t.bills.select("account_no"), t.bills.select("invoice_no"))


def build_report_index(spark: SparkSession, base: str) -> DataFrame:
    """Index of the stored report files by report reference."""
    t = Tables(spark, base)
    return documents.build_report_index(t.attachments.filter(F.lower(F.trim("kind")) == "report"))


def build_retry_list(spark: SparkSession, base: str) -> DataFrame:
    """Stored reports named in the error lists, to be tried again."""
    t = Tables(spark, base)
    return documents.build_retry_list(t.error_lists, t.attachments)


def rendered_report_export(spark: SparkSession, base: str, source: str = EXPORT_SOURCE,
                           start: str = EXPORT_START, end: str = EXPORT_END) -> DataFrame:
    """Rendered report files matched to invoices, checked for source and tax
    point range, classified, with the export manifest name."""
    t = Tables(spark, base)
    files = t.report_requests.select("file_name").distinct()
    matched = documents.match_rendered_reports(files, t.report_requests, source, start, end)
    return matched.withColumn("export_name", F.concat_ws("_", "invoice_no", "display_type"))


def attachment_display_name(spark: SparkSession, base: str) -> DataFrame:
    """Display name of every stored attachment."""
    return documents.attachment_display_name(Tables(spark, base).attachments)


def report_extract(spark: SparkSession, base: str) -> DataFrame:
    """One zipped CSV extract per report request: the request's invoice lines
    (its invoice's classified charges)."""
    t = Tables(spark, base)
    req = t.report_requests
    lines = classify_charges(t.bills, t.source_charges).join(
        req.select("request_id", "invoice_no"), "invoice_no")
    csv = exports.report_rows_csv(lines.drop("invoice_no"), "request_id", ["charge_id"])
    return exports.report_extract(req, csv)


def report_xml(spark: SparkSession, base: str) -> DataFrame:
    """One XML data document per report request."""
    t = Tables(spark, base)
    return exports.report_xml(t.report_requests.select(
        "request_id", "customer", "invoice_no", "account_no", "account_name", "source", "currency",
        "tax_point", "period_from", "period_to", "total", "report_name"))


def deliver_documents(spark: SparkSession, base: str) -> DataFrame:
    """Copy the export plan's documents to their targets, one outcome each
    (storage roots that do not exist give ``missing``)."""
    return exports.deliver_documents(attachment_export(spark, base))


def audit_report_files(spark: SparkSession, base: str) -> DataFrame:
    """Missing, unrequested and repeated report files."""
    t = Tables(spark, base)
    return requests.audit_report_files(t.report_requests, t.report_files)
