"""Supplier charge files: name check, line validation, whole-file acceptance,
sequence check, enrichment, mark-up and summaries.

An archive ``ref_yyyyMMdd_NNNN.zip`` holds one ``.csv`` entry of
pipe-separated detail lines (14 fields) closed by a trailer
``ref|yyyyMMdd|NNNN|count``.  A file is accepted or rejected whole, and
accepted files must arrive in gap-free number order per service ref.
Validation happens before anything is written, so nothing is undone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billforge.functions.text import code
from billforge.operators.landed import base_name, folder_lines

BAD_NAME = "bad name"
BAD_DATE = "bad date"
BAD_ENTRY = "bad entry"

TOO_MANY_FIELDS = "too many fields"
BAD_REF = "bad ref"
BLANK_FIELD = "blank field"
BAD_SEQUENCE = "bad sequence"
BAD_COUNT = "bad count"

MAX_DETAIL_FIELDS = 14

# Detail fields, in file order.
DETAIL_FIELDS = ("service_ref", "item_description", "item_reference", "serial_no", "start_date",
                 "start_time", "end_date", "end_time", "site", "supplier_reference", "currency",
                 "amount", "charge_type", "charge_description")


def supplier_lines(lines: DataFrame) -> DataFrame:
    return folder_lines(lines, "supplier")


def parse_charge_file_name(lines: DataFrame) -> DataFrame:
    """Each supplier archive's name check, split into service ref, file date
    and sequence.  Reasons in order: bad name, bad date, bad entry."""
    files = supplier_lines(lines).groupBy("file_path").agg(
        F.count_distinct("entry_name").alias("_entries"),
        F.min("entry_name").alias("_entry"),
        F.max(F.col("entry_name").isNull().cast("int")).alias("_null_entry"))
    name = F.regexp_replace(base_name(F.col("file_path")), r"\.zip$", "")
    parts = F.split(name, "_", -1)
    ref = parts.getItem(0)
    date_text = F.try_element_at(parts, F.lit(2))
    seq_text = F.try_element_at(parts, F.lit(3))
    ref_parts = F.split(ref, "-", -1)
    name_ok = ((F.size(parts) == 3) & (F.size(ref_parts) >= 3)
               & F.element_at(ref_parts, -1).rlike("^[0-9]+$") & seq_text.rlike("^[0-9]+$"))
    file_date = F.to_date(F.expr("try_to_timestamp(_date_text, 'yyyyMMdd')"))
    date_ok = date_text.rlike("^20[0-9]{6}$") & F.col("_file_date").isNotNull()
    entry_ok = ((F.col("_entries") == 1) & (F.col("_null_entry") == 0)
                & (F.lower(F.col("_entry")) == F.lower(F.concat(F.col("_name"), F.lit(".csv")))))
    step = files.select("*", name.alias("_name"), ref.alias("_ref"), date_text.alias("_date_text"),
                        seq_text.alias("_seq_text"), name_ok.alias("_name_ok"))
    step = step.withColumn("_file_date", file_date)
    reason = (F.when(~F.col("_name_ok"), F.lit(BAD_NAME))
              .when(~F.coalesce(date_ok, F.lit(False)), F.lit(BAD_DATE))
              .when(~F.coalesce(entry_ok, F.lit(False)), F.lit(BAD_ENTRY)))
    parsed = F.col("_name_ok") & F.coalesce(date_ok, F.lit(False))
    return step.select(
        "file_path",
        F.when(parsed, F.col("_ref")).alias("service_ref"),
        F.when(parsed, F.col("_file_date")).alias("file_date"),
        F.when(parsed, F.col("_seq_text").try_cast("int")).alias("seq"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        F.when(parsed, F.col("_seq_text")).alias("seq_text"))


def validate_charge_lines(lines: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Every line of a correctly named supplier file, classified as detail or
    trailer, with the first failed check as its reason."""
    names = names if names is not None else parse_charge_file_name(lines)
    ok = names.filter("valid").select("file_path", "service_ref", "file_date", "seq_text")
    rows = supplier_lines(lines).join(ok, "file_path", "inner")
    f = F.split(F.col("line"), r"\|", -1)
    n = F.size(f)
    field = [None] + [F.try_element_at(f, F.lit(i)) for i in range(1, 5)]
    is_trailer = F.coalesce(field[2] == F.date_format("file_date", "yyyyMMdd"), F.lit(False))
    blank = F.exists(f, lambda x: x == "")
    trailer_reason = (F.when(n != 4, F.lit(TOO_MANY_FIELDS))
                      .when(field[1] != F.col("service_ref"), F.lit(BAD_REF))
                      .when(field[3] != F.col("seq_text"), F.lit(BAD_SEQUENCE))
                      .when(~field[4].rlike("^[0-9]+$"), F.lit(BAD_COUNT)))
    detail_reason = (F.when(n > MAX_DETAIL_FIELDS, F.lit(TOO_MANY_FIELDS))
                     .when(field[1] != F.col("service_ref"), F.lit(BAD_REF))
                     .when(blank, F.lit(BLANK_FIELD)))
    reason = F.when(is_trailer, trailer_reason).otherwise(detail_reason)
    return rows.select(
        "file_path", "line_no",
        F.when(is_trailer, F.lit("trailer")).otherwise(F.lit("detail")).alias("line_kind"),
        reason.isNull().alias("valid"), reason.alias("reason"),
        F.when(is_trailer, field[4].try_cast("bigint")).alias("_count"), "line")


def accept_charge_files(lines: DataFrame) -> DataFrame:
    """Accept or reject each supplier file whole: valid name, every line
    valid, exactly one trailer, no detail after it, and its count equal to
    the detail lines before it."""
    names = parse_charge_file_name(lines)
    checked = validate_charge_lines(lines, names)
    is_t = F.col("line_kind") == "trailer"
    per_file = checked.groupBy("file_path").agg(
        F.count(F.when(~is_t, 1)).alias("detail_lines"),
        F.count(F.when(is_t, 1)).alias("_trailers"),
        F.max(F.when(is_t, F.col("line_no"))).alias("_trailer_line"),
        F.max(F.when(~is_t, F.col("line_no"))).alias("_last_detail"),
        F.max(F.when(is_t, F.col("_count"))).alias("_count"),
        F.min(F.col("valid").cast("int")).alias("_all_valid"))
    out = names.join(per_file, "file_path", "left")
    one = F.coalesce(F.col("_trailers"), F.lit(0)) == 1
    trailer_count = F.when(one, F.col("_count"))
    accepted = (F.col("valid") & one & (F.col("_all_valid") == 1)
                & (F.col("_last_detail").isNull() | (F.col("_last_detail") < F.col("_trailer_line")))
                & (trailer_count == F.col("detail_lines")))
    return out.select(
        "file_path", "service_ref", "seq",
        F.coalesce(F.col("detail_lines"), F.lit(0)).cast("bigint").alias("detail_lines"),
        trailer_count.cast("bigint").alias("trailer_count"),
        F.coalesce(accepted, F.lit(False)).alias("accepted"))


def check_file_sequence(lines: DataFrame, expected_start: DataFrame | None = None) -> DataFrame:
    """Accepted files in gap-free number order per service ref.

    Per ref the expected number starts at 1 (or at ``expected_start``:
    ``service_ref, next_seq`` from the stored counters).  Among files with the
    same number the earliest arrival, then lowest path, is the candidate.
    Candidates in number order are in sequence while ``seq`` equals the
    expected number; the first gap stops the ref.  Equivalently, the k-th
    candidate at or above the start is in sequence when ``seq = start + k - 1``.
    """
    acc = accept_charge_files(lines).filter("accepted")
    arrived = supplier_lines(lines).groupBy("file_path").agg(F.min("arrived_at").alias("arrived_at"))
    files = acc.join(arrived, "file_path")
    if expected_start is not None:
        files = files.join(expected_start, "service_ref", "left")
    else:
        files = files.withColumn("next_seq", F.lit(None).cast("int"))
    files = files.withColumn("_start", F.coalesce(F.col("next_seq"), F.lit(1)))
    by_seq = Window.partitionBy("service_ref", "seq").orderBy("arrived_at", "file_path")
    files = files.withColumn("_cand", F.row_number().over(by_seq) == 1)
    cands = files.filter(F.col("_cand") & (F.col("seq") >= F.col("_start")))
    by_ref = Window.partitionBy("service_ref").orderBy("seq")
    ranked = cands.withColumn("_k", F.row_number().over(by_ref)).select(
        "file_path", (F.col("seq") == F.col("_start") + F.col("_k") - 1).alias("_in"))
    return (files.join(ranked, "file_path", "left")
            .select("file_path", "service_ref", "seq",
                    F.coalesce(F.col("_in"), F.lit(False)).alias("in_sequence")))


def detail_charges(lines: DataFrame, in_sequence: DataFrame | None = None) -> DataFrame:
    """Detail lines of accepted, in-sequence files as typed charges; fields that
    a shorter line lacks are null."""
    seq = in_sequence if in_sequence is not None else check_file_sequence(lines)
    good = seq.filter("in_sequence").select("file_path")
    dates = parse_charge_file_name(lines).select("file_path", F.date_format("file_date", "yyyyMMdd").alias("_day"))
    rows = supplier_lines(lines).join(good, "file_path", "left_semi").join(dates, "file_path")
    f = F.split(F.col("line"), r"\|", -1)
    is_trailer = F.coalesce(F.try_element_at(f, F.lit(2)) == F.col("_day"), F.lit(False))
    is_detail = ~is_trailer & (F.size(f) <= len(DETAIL_FIELDS))
    cols = [F.try_element_at(f, F.lit(i + 1)).alias(name) for i, name in enumerate(DETAIL_FIELDS)]
    typed = rows.filter(is_detail).select("file_path", "line_no", *cols)
    return (typed.withColumn("amount", F.col("amount").try_cast("decimal(18,2)"))
            .withColumn("start_date", F.to_date(F.expr("try_to_timestamp(start_date, 'yyyy-MM-dd')")))
            .withColumn("charge_type", F.upper(F.trim("charge_type")))
            .withColumn("currency", F.upper(F.trim("currency"))))


UNKNOWN_REF = "unknown service ref"
NO_PRODUCT_CODE = "no product code"
UNKNOWN_SITE = "unknown site"
UNKNOWN_ACCOUNT = "unknown account"
NO_MARKUP = "no mark-up"


def lookup(lookups: DataFrame, kind: str, name: str, *columns: str) -> DataFrame:
    """One kind of lookup: its code as ``name`` with the columns given
    (``"old new"`` renames).  Of several rows for a code the first counts."""
    values = [c.split(" ") for c in columns]
    rows = lookups.where(F.lower(F.trim("kind")) == kind).withColumn("code", code("code"))
    keys = ["code"] + (["customer_id"] if ["customer_id", "customer"] in values and kind != "service_ref" else [])
    first = rows.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(old).alias(new) for old, new in values]), "lookup_id").alias("v"))
    return first.select(F.col("code").alias(name), "v.*")


def enrich_supplier_charges(charges: DataFrame, refs: DataFrame, codes: DataFrame, sites: DataFrame,
                            accounts: DataFrame) -> DataFrame:
    """Look up each supplier charge's customer (by service ref), product code
    (by customer and charge type), site account and account; the first miss
    is the reject reason.

    Lookups: ``refs(service_ref, customer)``, ``codes(customer, charge_type,
    product_code)``, ``sites(site, account_no)``, ``accounts(account_no)``.
    Codes compare trimmed and in upper case.
    """
    acc = accounts.select("account_no").distinct().withColumn("_acc", F.lit(True))
    j = (charges.withColumn("service_ref", code("service_ref")).withColumn("site", code("site"))
         .join(refs, "service_ref", "left")
         .join(codes, ["customer", "charge_type"], "left")
         .join(sites, "site", "left")
         .join(acc, "account_no", "left"))
    reason = (F.when(F.col("customer").isNull(), F.lit(UNKNOWN_REF))
              .when(F.col("product_code").isNull(), F.lit(NO_PRODUCT_CODE))
              .when(F.col("account_no").isNull(), F.lit(UNKNOWN_SITE))
              .when(F.col("_acc").isNull(), F.lit(UNKNOWN_ACCOUNT)))
    return (j.withColumn("reason", reason)
            .withColumn("status", F.when(F.col("reason").isNull(), F.lit("ACCEPTED")).otherwise(F.lit("REJECTED")))
            .drop("_acc"))


def apply_markup(enriched: DataFrame, markups: DataFrame, already: DataFrame | None = None) -> DataFrame:
    """Mark up accepted charges not yet marked up: ``amount × (1 + percent /
    100)``, half up to 2 places, by customer and product code.  Charges with
    no mark-up rule are kept with status ``no mark-up`` so they can be
    counted."""
    rows = enriched.filter(F.col("status") == "ACCEPTED")
    if already is not None:
        rows = rows.join(already.select("file_path", "line_no"), ["file_path", "line_no"], "left_anti")
    j = rows.join(markups, ["customer", "product_code"], "left")
    marked = F.round(F.col("amount") * (F.lit(1) + F.col("percent") / F.lit(100)), 2).cast("decimal(18,2)")
    return j.withColumn("marked_amount", F.when(F.col("percent").isNotNull(), marked)).withColumn(
        "markup_status", F.when(F.col("percent").isNull(), F.lit(NO_MARKUP)).otherwise(F.lit("MARKED UP")))


def summarise_supplier_charges(marked: DataFrame, runs: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Monthly summary charges per customer, account, product code and
    currency from marked-up detail, held for customers being billed (an
    active run with an open period); existing summaries are updated by
    replacing the same keys."""
    billing = (runs.filter(F.col("active") & F.col("period_end").isNull())
               .select(F.col("group_id").alias("_busy")).distinct())
    rows = marked.filter(F.col("markup_status") == "MARKED UP").withColumn(
        "month", F.trunc("start_date", "month"))
    keys = ["customer", "account_no", "product_code", "currency", "month"]
    summary = rows.groupBy(*keys).agg(F.sum("marked_amount").cast("decimal(18,2)").alias("amount"),
                                      F.count(F.lit(1)).alias("charges"))
    summary = summary.join(billing, summary.customer == billing._busy, "left")
    summary = summary.withColumn("status", F.when(F.col("_busy").isNotNull(), F.lit("HELD"))
                                 .otherwise(F.lit("SUMMARISED"))).drop("_busy")
    if existing is None:
        return summary
    updated = summary.filter(F.col("status") == "SUMMARISED")
    return existing.join(updated.select(*keys), keys, "left_anti").unionByName(updated, allowMissingColumns=True)
