"""Stored documents: invoice PDFs, CDR archives and report attachments.

Names are parsed into kind, invoice, account and date; attachments are
selected for a billing source and date range, given unique export names,
located on storage and listed in a 13-column manifest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billforge.functions.dates import english_month_first_day
from billforge.functions.sequence import gap_free_index

# Attachment kind → manifest section.
SECTIONS = {"report": 1, "monthly_cdr": 2, "daily_cdr": 3, "other": 4}

# Billing source → (short code, downstream code).  Sources not listed keep
# their own name for both; ebillz's downstream code depends on the account.
SOURCE_CODES = {
    "GCB Data": ("GCB1", "GCBR"),
    "Conglom": ("GCB3", "GCBR"),
    "MS": ("GCB5", "GCBR"),
    "Globaldial": ("GCB7", "GCBR"),
    "MMS": ("MMS", "GCBR"),
    "Nostro": ("Nostro", "GCBR"),
    "GSO": ("GSO", "GCBW"),
    "Arbor": ("Arbor", "PESP"),
    "IVIW": ("IVIW", "PESP"),
    "MOBI": ("MOBI", "DNS"),
    "RevShare": ("RSMA", "SSBS"),
    "TeleBusiness": ("TeleBusiness", "SSBS"),
    "Storm": ("Storm", "STRM"),
    "ebillz": ("ROI", None),
}
EBILLZ_C_ACCOUNT, EBILLZ_OTHER = "MOVE", "EBLZ"

# Report display types by report-name prefix, in the order they are listed.
REPORT_TYPES = [
    ("Invoice", ["0._Data_Services_Invoice", "0._Strategic_Invoice", "0._Conglomerate_Invoice", "0._MS_Invoice",
                 "0._MS_Invoice_(Belgacom)", "0._Managed_Services_Invoice", "0._Invoice_by_Customer",
                 "0._MMS_Invoice", "0._Sybase_Invoice", "0._Nostro_Invoice"]),
    ("Billing Region Summary", ["1._Data_Summary_Global_Charges_Report_Grouped_By_Billing_Region"]),
    ("Service Reference Summary", ["2._Data_Services_Summary_Billing_Report",
                                   "D2._Data_Services_Summary_Billing_Report"]),
    ("Site Detail", ["3._Data_Services_Detailed_Billing_Report"]),
    ("Service Reference Detail", ["4._Data_Services_Detailed_Billing_Report",
                                  "D3._Data_Services_Detailed_Billing_Report"]),
    ("Tax Summary", ["4._Data_Services_Summary_Tax_Report"]),
    ("Tax Detail", ["5._Data_Services_Detailed_Tax_Report"]),
    ("Tax", ["5._Data_Tax_Report"]),
    ("CPS Voice Usage Summary", ["13._CPS_Voice_Summary"]),
    ("Service Summary", ["1._Strategic_PNN3_Detail", "1._Strategic_Globaldial_Detail"]),
    ("Invoice (Quarterly)", ["0._Conglomerate_Invoice_-_QBMR"]),
    ("Leased - Consolidated Summary", ["L1._(BYD)_Consolidated_Summary", "L1._Consolidated_Summary"]),
    ("Leased - Consolidated Summary (Quarterly)", ["L1._Consolidated_Summary_-_QBMR"]),
    ("Leased - Credits and Adjustments", ["L3._Credit_Adjustments"]),
    ("Leased - Rentals", ["L4._Rentals", "L4._(BYD)_Rentals"]),
    ("Leased - Sundry Charges", ["L5._Sundry_Charges"]),
    ("Leased - Installation Charges", ["L6._Installation_Charges"]),
    ("Switched - Consolidated Summary (Quarterly)", ["S1._Consolidated_Summary_QBMR",
                                                    "S2._Consolidated_Summary_QBMR"]),
    ("Switched - Consolidated Summary", ["S1._Consolidated_Summary", "S2._(WOL)_Consolidated_Summary",
                                         "S2._(BYD)_Consolidated_Summary", "S2._Consolidated_Summary"]),
    ("Switched - Easy Access Quarterly", ["S11._Easy_Access_Quarterly_Charges"]),
    ("Switched - Easy Access Usage", ["S12._Easy_Access_Usage_Charges"]),
    ("Switched - Installation Charges", ["S13._Installation_Charges", "S13._(BYD)_Installation_Charges"]),
    ("Switched - Rentals", ["S14._Rental_Charges", "S14._(BYD)_Rental_Charges"]),
    ("Switched - Source Discounts", ["S15._Source_Discounts", "S15._(BYD)_Source_Discounts"]),
    ("Switched - Special Charges", ["S16._Special_Charges_Summary"]),
    ("Switched - Sundry Charges", ["S.17_Sundry_Charges", "S17._(BYD)_Sundry_Charges"]),
    ("Switched - Usage Summary", ["S18._Usage_Summary", "S19._Usage_Summary"]),
    ("Switched - VPN Charges", ["S20._VPN_Charges_Summary"]),
    ("Switched - Authorisation Code Charges", ["S3._Authorisation_Code_Charges"]),
    ("Switched - Billing Number Charges", ["S4._Billing_Number_Charge", "S4._(BYD)_Billing_Number_Charge",
                                           "S5._Billing_Number_Charge", "S5_2._Billing_Number_Charge",
                                           "S5._(WOL)_Billing_Number_Charge"]),
    ("Switched - Call Charges Summary", ["S6._Call_Charges_Summary", "S6._(BYD)_Call_Charges_Summary"]),
    ("Switched - Callink Charges", ["S7._Callink_Charges", "S7._(BYD)_Callink_Charges"]),
    ("Switched - Credits and Adjustments", ["S8._Credits_and_Adjustments"]),
    ("Summary Sheet", ["1._Summary_Invoice_Sheet_by_Customer"]),
    ("Detailed Billing", ["2._Detailed_Billing_Report_by_Customer"]),
    ("Charges Summary", ["1._MMS_Charges_Summary", "1._Sybase_Charges_Summary"]),
    ("Termination Summary", ["1._MMS_Termination_Summary", "1._Sybase_Termination_Summary"]),
    ("Transit Summary", ["1._MMS_Transit_Summary", "1._Sybase_Transit_Summary"]),
    ("Summary", ["1._Nostro_Summary"]),
    ("Detail", ["2._Nostro_Detail"]),
    ("Premium Rate Summary", ["0._TeleBusiness_Summary"]),
    ("Premium Rate Call Summary", ["1._TeleBusiness_CR_Summary"]),
    ("Premium Rate Call Detail", ["2._TeleBusiness_CR_Detail"]),
]


def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _report_type_sql(col: str) -> str:
    # Where one prefix extends another the longer must win, so test longest first.
    rules = sorted(((p, t) for t, ps in REPORT_TYPES for p in ps), key=lambda r: -len(r[0]))
    arms = " ".join(f"WHEN startswith({col}, {_sql_text(p)}) THEN {_sql_text(t)}" for p, t in rules)
    return f"CASE {arms} ELSE {col} END"


def classify_report_type(df: DataFrame, name_col: str = "report_name", out: str = "display_type") -> DataFrame:
    """Report name → display type by prefix rules; no match keeps the name."""
    return df.withColumn(out, F.expr(_report_type_sql(f"`{name_col}`")))


def source_codes(df: DataFrame, source_col: str = "source", account_col: str = "account_no") -> DataFrame:
    """Add the billing source's short and downstream codes."""
    src = F.trim(F.col(source_col))
    short = src
    down = src
    for s, (sc, dc) in reversed(list(SOURCE_CODES.items())):
        short = F.when(src == s, F.lit(sc)).otherwise(short)
        if dc is None:
            dc_col = F.when(F.trim(F.col(account_col)).startswith("C"), F.lit(EBILLZ_C_ACCOUNT)) \
                .otherwise(F.lit(EBILLZ_OTHER))
        else:
            dc_col = F.lit(dc)
        down = F.when(src == s, dc_col).otherwise(down)
    return df.withColumn("short_code", short).withColumn("downstream_code", down)


def parse_document_names(attachments: DataFrame) -> DataFrame:
    """Classify each stored name as an invoice PDF, daily or monthly CDR
    archive, or invalid, and split out invoice, account and date parts."""
    name = F.col("name")
    lower = F.lower(name)
    stem = F.regexp_replace(name, r"\.[^.]*$", "")
    parts = F.split(stem, "_", -1)

    def part(i: int) -> F.Column:
        p = F.try_element_at(parts, F.lit(i + 1))
        return F.when(F.length(p) > 0, p)

    is_pdf = lower.endswith(".pdf")
    is_zip = lower.endswith(".zip")
    daily = is_zip & name.startswith("D")
    monthly = is_zip & name.startswith("M")
    kind = (F.when(is_pdf, F.lit("invoice")).when(daily, F.lit("daily_cdr"))
            .when(monthly, F.lit("monthly_cdr")).otherwise(F.lit("invalid")))
    invoice_no = F.when(is_pdf, part(0)).when(monthly, part(1))
    account_no = F.when(is_pdf, part(1)).when(daily | monthly, part(2))
    doc_date = (F.when(is_pdf, english_month_first_day(part(3), part(4)))
                .when(daily, F.to_date(F.try_to_timestamp(part(1), F.lit("yyyyMMdd"))))
                .when(monthly, english_month_first_day(part(4), part(5))))
    return attachments.select("attachment_id", kind.alias("kind"), invoice_no.alias("invoice_no"),
                              account_no.alias("account_no"), doc_date.alias("doc_date"))


def select_attachments(attachments: DataFrame, source: str, start, end) -> DataFrame:
    """A source's attachments dated in ``[start, end]`` (attachment date for
    daily CDRs, tax point otherwise), with their manifest section."""
    kind = F.lower(F.trim("kind"))
    section = F.create_map(*[x for k, v in SECTIONS.items() for x in (F.lit(k), F.lit(v))])[kind]
    day = F.when(kind == "daily_cdr", F.col("attachment_date")).otherwise(F.col("tax_point"))
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    return (attachments.filter((F.trim("source") == source) & day.between(lo, hi))
            .select("attachment_id", section.cast("int").alias("section"), "account_no", "invoice_no",
                    "location", "name", "kind", "source", "account_name", "tax_point", "period_from",
                    "period_to", "total", "currency", "attachment_date", "folder_name"))


def locate_attachments(selected: DataFrame, archive_root: str, live_root: str,
                       files: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Resolve each location: ``archive…`` drops its first 8 characters under
    the archive root, anything else sits under the live root.  With a file
    listing (``path`` column, e.g. from ``list_files``) the missing files
    form the error list."""
    loc = F.col("location")
    resolved = F.when(loc.startswith("archive"),
                      F.concat(F.lit(archive_root.rstrip("/") + "/"), F.expr("substring(location, 9)"))) \
        .otherwise(F.concat(F.lit(live_root.rstrip("/") + "/"), loc))
    located = selected.withColumn("source_path", resolved)
    if files is None:
        return located, located.limit(0)
    listing = files.select(F.col("path").alias("source_path"))
    return (located.join(listing, "source_path", "left_semi"),
            located.join(listing, "source_path", "left_anti"))


def export_file_names(selected: DataFrame) -> DataFrame:
    """A unique target name per exported attachment: the base name (the
    folder name for other attachments); when a name is taken, later holders
    add ``_account`` to the name and invoice number.  Clashes that remain
    are flagged."""
    base = F.when(F.lower(F.trim("kind")) == "other", F.coalesce(F.col("folder_name"), F.col("name"))) \
        .otherwise(F.col("name"))
    w = Window.partitionBy("_base").orderBy("attachment_id")
    named = selected.withColumn("_base", base).withColumn("_rank", F.row_number().over(w))
    stem = F.regexp_replace("_base", r"\.[^.]*$", "")
    ext = F.regexp_extract("_base", r"(\.[^.]*)$", 1)
    renamed = F.concat(stem, F.lit("_"), F.col("account_no"), ext)
    named = (named.withColumn("target_name", F.when(F.col("_rank") == 1, F.col("_base")).otherwise(renamed))
             .withColumn("export_invoice_no", F.when(F.col("_rank") == 1, F.col("invoice_no"))
                         .otherwise(F.concat_ws("_", F.col("invoice_no"), F.col("account_no")))))
    w2 = Window.partitionBy("target_name")
    return (named.withColumn("clash", F.count(F.lit(1)).over(w2) > 1)
            .drop("_base", "_rank"))


MANIFEST_COLUMNS = ("short_code", "downstream_code", "account_no", "account_name", "invoice_no", "tax_point",
                    "period_from", "period_to", "total", "currency", "attachment_date", "file_type", "file_name")


def _csv_field(c: F.Column) -> F.Column:
    text = F.coalesce(c.cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[",\r\n]'), quoted).otherwise(text)


def export_manifest(named: DataFrame) -> DataFrame:
    """The 13-column manifest: a header, the rows by section (reports,
    monthly CDRs, daily CDRs, other attachments), then ``Total = n``.  Daily
    CDRs leave the invoice fields blank; fields are CSV-quoted when needed."""
    rows = source_codes(named)
    daily = F.lower(F.trim("kind")) == "daily_cdr"
    values = {
        "short_code": F.col("short_code"), "downstream_code": F.col("downstream_code"),
        "account_no": F.col("account_no"), "account_name": F.col("account_name"),
        "invoice_no": F.when(~daily, F.col("export_invoice_no")),
        "tax_point": F.when(~daily, F.date_format("tax_point", "dd/MM/yyyy")),
        "period_from": F.when(~daily, F.date_format("period_from", "dd/MM/yyyy")),
        "period_to": F.when(~daily, F.date_format("period_to", "dd/MM/yyyy")),
        "total": F.when(~daily, F.col("total").cast("decimal(18,2)").cast("string")),
        "currency": F.col("currency"), "attachment_date": F.date_format("attachment_date", "dd/MM/yyyy"),
        "file_type": F.lower(F.trim("kind")), "file_name": F.col("target_name"),
    }
    body = rows.select(F.col("section"), F.col("target_name").alias("_k"),
                       F.concat_ws(",", *[_csv_field(values[c]) for c in MANIFEST_COLUMNS]).alias("line"))
    header = rows.sparkSession.createDataFrame([(0, "", ",".join(MANIFEST_COLUMNS))], "section int, _k string, line string")
    count = rows.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(9).alias("section"), F.lit("").alias("_k"), F.concat(F.lit("Total = "), F.col("n")).alias("line"))
    lines = header.unionByName(body).unionByName(count)
    return gap_free_index(lines, ["section", "_k", "line"], "line_no").select(
        F.col("line_no").cast("bigint"), "section", "line")


def run_summary(outcomes: DataFrame, kind_col: str = "kind", status_col: str = "status") -> DataFrame:
    """Counts per kind and outcome, with per-kind and grand totals."""
    return (outcomes.rollup(kind_col, status_col).agg(F.count(F.lit(1)).alias("items"))
            .select(F.coalesce(F.col(kind_col), F.lit("ALL")).alias("kind"),
                    F.coalesce(F.col(status_col), F.lit("ALL")).alias("status"), "items"))


def register_dropped_documents(docs: DataFrame, accounts: DataFrame, invoices: DataFrame) -> DataFrame:
    """Register parsed documents: a daily CDR attaches to a known account, an
    invoice PDF creates its invoice for a known account, and a monthly CDR
    needs an existing invoice (held, or created by a PDF of the same batch)
    and takes its stored number.  Anything else is rejected with a reason."""
    acc = accounts.select(F.trim("account_no").alias("account_no")).distinct().withColumn("_acc", F.lit(True))
    pdfs = docs.filter(F.col("kind") == "invoice").select(
        F.upper(F.trim("invoice_no")).alias("_inv_key"), F.col("invoice_no").alias("_stored"))
    held = invoices.select(F.upper(F.trim("invoice_no")).alias("_inv_key"), F.col("invoice_no").alias("_stored"))
    known = held.unionByName(pdfs).groupBy("_inv_key").agg(F.min("_stored").alias("_stored"))
    j = (docs.join(acc, "account_no", "left")
         .join(known, F.upper(F.trim(docs.invoice_no)) == known._inv_key, "left"))
    has_acc = F.coalesce(F.col("_acc"), F.lit(False))
    reason = (F.when(F.col("kind") == "invalid", F.lit("invalid name"))
              .when(~has_acc, F.lit("unknown account"))
              .when((F.col("kind") == "monthly_cdr") & F.col("_stored").isNull(), F.lit("unknown invoice")))
    return j.select("attachment_id", "kind", "account_no",
                    F.when(F.col("kind") == "monthly_cdr", F.col("_stored")).otherwise(F.col("invoice_no"))
                    .alias("invoice_no"), "doc_date",
                    F.when(reason.isNull(), F.lit("registered")).otherwise(F.lit("rejected")).alias("outcome"),
                    reason.alias("reason"))


MISSING_REF, MISSING_TEXT, NOT_DETERMINED = -1, "MISSING", "Not determined"


def build_report_index(reports: DataFrame) -> DataFrame:
    """Index rendered report files ``invoice_reference_type.ext`` by their
    report reference (the name's second part); names that do not split give
    -1, ``MISSING`` and ``Not determined``.  Rebuilt in full each run."""
    stem = F.regexp_replace("name", r"\.[^.]*$", "")
    parts = F.split(stem, "_", 3)
    ok = F.size(parts) == 3
    ref = F.try_element_at(parts, F.lit(2)).try_cast("bigint")
    good = ok & ref.isNotNull()
    return reports.select(
        F.when(good, ref).otherwise(F.lit(MISSING_REF)).alias("report_ref"),
        F.when(good, F.try_element_at(parts, F.lit(1))).otherwise(F.lit(MISSING_TEXT)).alias("invoice_reference"),
        F.when(good, F.try_element_at(parts, F.lit(3))).otherwise(F.lit(NOT_DETERMINED)).alias("report_type"),
        F.col("location"), F.col("name"),
        F.concat_ws("_", F.when(good, F.try_element_at(parts, F.lit(1))), F.when(good, ref),
                    F.when(good, F.try_element_at(parts, F.lit(3)))).alias("output_name"))


def build_retry_list(errors: DataFrame, attachments: DataFrame) -> DataFrame:
    """Reports to try again: one row for each line of an error list whose last
    word, ``<invoice>_<reference>``, names a stored report
    ``<invoice>_<reference>_...``.

    References are numbers, so leading zeros don't count; of several reports
    with one invoice and reference the first stored one is taken.
    """
    number = lambda text: F.regexp_replace(text, "^0+(?=.)", "")
    part = F.split("name", "_")
    reports = (attachments.where((F.lower(F.trim("kind")) == "report") & (F.size(part) >= 3))
               .where(part[1].rlike("^[0-9]+$")).groupBy(part[0].alias("invoice"), number(part[1]).alias("reference"))
               .agg(F.min_by(F.struct("name", "location"), "attachment_id").alias("report")))
    last_word = r"(?:^|\s)(\S*)_([0-9]+)\s*$"
    named = errors.where(F.col("line").rlike(last_word)).select(
        "error_id", F.replace("file_name", F.lit("error"), F.lit("list")).alias("list_file"),
        F.regexp_extract("line", last_word, 1).alias("invoice"), number(F.regexp_extract("line", last_word, 2)).alias("reference"))
    return named.join(reports, ["invoice", "reference"]).select("error_id", "list_file", F.concat_ws(
        ",", F.replace("report.name", F.lit(" "), F.lit("_")), "report.location", F.concat_ws("_", "invoice", "reference")).alias("retry_line"))


# Billing sources whose reports are rendered.
RENDERED_SOURCES = ("GCB Data", "Conglom", "MS", "Globaldial", "GSO", "MMS", "TeleBusiness", "Nostro")


def match_rendered_reports(files: DataFrame, invoices: DataFrame, source: str, start, end) -> DataFrame:
    """Split ``invoiceId_reference_type`` file names and check, in order:
    invoice found, invoice of the requested source, tax point in the
    inclusive range.  Matches carry their display type."""
    stem = F.regexp_replace("file_name", r"\.[^.]*$", "")
    parts = F.split(stem, "_", 2)
    f = files.select("file_name", F.try_element_at(parts, F.lit(1)).alias("_inv"),
                     F.try_element_at(parts, F.lit(2)).alias("report_name"))
    inv = invoices.groupBy(F.col("invoice_no").alias("_inv")).agg(
        F.min("source").alias("_source"), F.min("tax_point").alias("_tax_point"))
    j = f.join(inv, "_inv", "left")
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    reason = (F.when(F.col("_source").isNull(), F.lit("invoice not found"))
              .when((F.trim("_source") != source) | ~F.lit(source).isin(*RENDERED_SOURCES), F.lit("wrong source"))
              .when(~F.col("_tax_point").between(lo, hi), F.lit("tax point outside range")))
    out = j.select("file_name", F.col("_inv").alias("invoice_no"), "report_name",
                   F.col("_tax_point").alias("tax_point"), reason.alias("error"))
    return classify_report_type(out, "report_name", "display_type")


# Display names of stored attachments that are not reports.
DAILY_CDRS, MONTHLY_CDRS, MANUAL = "Daily CDRs", "Monthly CDRs", " (Manual)"


def attachment_display_name(attachments: DataFrame) -> DataFrame:
    """Display name of each stored attachment: reports by their report-type
    rules (on the name after the invoice number), CDR archives as daily or
    monthly CDRs with a part number when the name ends ``partN``, other
    attachments by their folder name; a name no rule recognises keeps its
    own name marked ``(Manual)``."""
    kind = F.lower(F.trim("kind"))
    stem = F.regexp_replace("name", r"\.[^.]*$", "")
    after_invoice = F.regexp_replace(stem, r"^[^_]*_", "")
    part = F.regexp_extract(stem, r"(?i)part[_ ]?([0-9]+)$", 1)

    def with_part(base: str) -> F.Column:
        return F.when(part != "", F.concat(F.lit(base + " Part "), part)).otherwise(F.lit(base))

    typed = classify_report_type(attachments.withColumn("_after", after_invoice), "_after", "_type")
    report_name = F.when(F.col("_type") != F.col("_after"), F.col("_type")) \
        .otherwise(F.concat(F.col("name"), F.lit(MANUAL)))
    display = (F.when(kind == "report", report_name)
               .when(kind == "daily_cdr", with_part(DAILY_CDRS))
               .when(kind == "monthly_cdr", with_part(MONTHLY_CDRS))
               .when(F.col("folder_name").isNotNull(), F.col("folder_name"))
               .otherwise(F.concat(F.col("name"), F.lit(MANUAL))))
    return typed.select("attachment_id", "source", "kind", "name", display.alias("display_name"))
