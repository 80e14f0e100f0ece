"""Transfer manifests: the pipe-separated list of completed reports sent to
the invoice portal, written from report requests and read back on arrival.

A ``Control`` line (11 fields) opens an invoice; each ``Report`` line
(3 fields) after it names one report file of that invoice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billforge.functions.dates import MANIFEST_DATE
from billforge.functions.sequence import gap_free_index
from billforge.operators.landed import folder_lines
from billforge.session import checkpoint_dir
from billforge.sources.stored import StoredTables

CONTROL_FIELDS = ("customer", "invoice_no", "account_no", "account_name", "source", "currency",
                  "tax_point", "period_from", "period_to", "total")
DATE_FIELDS = ("tax_point", "period_from", "period_to")


def _manifest_date(text) -> F.Column:
    return F.to_date(F.expr(f"try_to_timestamp({text}, '{MANIFEST_DATE}')"))


def read_transfer_manifest(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Report rows carrying their latest earlier Control line's fields, and
    the rejected lines (other line types, malformed lines, reports before any
    control) with file and line number."""
    tl = folder_lines(lines, "transfer").withColumn("f", F.split("line", r"\|", -1))
    n = F.size("f")
    kind = F.col("f").getItem(0)
    is_control = (kind == "Control") & (n == 11)
    is_report = (kind == "Report") & (n == 3)
    w = (Window.partitionBy("file_path").orderBy("line_no")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    control = F.last(F.when(is_control, F.col("f")), True).over(w)
    marked = tl.select("file_path", "line_no", "line", "f", is_control.alias("_c"),
                       is_report.alias("_r"), control.alias("_ctl"))
    reports = marked.filter(F.col("_r") & F.col("_ctl").isNotNull())
    ctl = {name: F.col("_ctl").getItem(i + 1) for i, name in enumerate(CONTROL_FIELDS)}
    out = reports.select(
        "file_path", "line_no",
        *[ctl[c].alias(c) for c in CONTROL_FIELDS if c not in DATE_FIELDS and c != "total"],
        *[_manifest_date(f"_ctl[{CONTROL_FIELDS.index(c) + 1}]").alias(c) for c in DATE_FIELDS],
        ctl["total"].try_cast("decimal(18,2)").alias("total"),
        F.col("f").getItem(1).alias("file_name"), F.col("f").getItem(2).alias("display_name"))
    out = out.select("file_path", "line_no", "customer", "invoice_no", "account_no", "account_name",
                     "source", "currency", "tax_point", "period_from", "period_to", "total",
                     "file_name", "display_name")
    rejects = marked.filter(~F.col("_c") & ~(F.col("_r") & F.col("_ctl").isNotNull())).select(
        "file_path", "line_no", "line",
        F.when(F.col("_r"), F.lit("report before control"))
         .when(kind.isin("Control", "Report"), F.lit("malformed line"))
         .otherwise(F.lit("unknown line type")).alias("reason"))
    return out, rejects


def _fmt_date(c: str) -> F.Column:
    return F.coalesce(F.date_format(c, MANIFEST_DATE), F.lit(""))


def _joined(*cols: F.Column) -> F.Column:
    """Fields joined with ``|``; a null prints empty, so columns never shift."""
    return F.array_join(F.array(*[F.coalesce(c.cast("string"), F.lit("")) for c in cols]), "|")


def build_transfer_manifest(requests: DataFrame) -> DataFrame:
    """Transfer manifest of completed non-trial requests in file-name order:
    a Control line whenever the invoice changes, then a Report line per file.

    Ordering is global, so requests are numbered with a gap-free index
    (range-partitioned sort plus per-partition offsets); the previous
    request is found by an equi-join on index - 1, and lines are numbered
    the same way.
    """
    done = requests.filter((F.col("status") == "Completed") & ~F.col("trial"))
    idx = gap_free_index(done, ["file_name", "request_id"], "idx")
    prev = idx.select((F.col("idx") + 1).alias("idx"), F.col("invoice_no").alias("_prev_invoice"))
    walked = idx.join(prev, "idx", "left")
    new_invoice = ~F.col("_prev_invoice").eqNullSafe(F.col("invoice_no"))
    control = _joined(F.lit("Control"), F.col("customer"), F.col("invoice_no"), F.col("account_no"),
                      F.col("account_name"), F.col("source"), F.col("currency"), _fmt_date("tax_point"),
                      _fmt_date("period_from"), _fmt_date("period_to"),
                      F.col("total").cast("decimal(18,2)").cast("string"))
    report = _joined(F.lit("Report"), F.col("file_name"), F.col("display_name"))
    items = F.when(new_invoice, F.array(F.struct(F.lit(0).alias("k"), control.alias("line")),
                                        F.struct(F.lit(1).alias("k"), report.alias("line")))) \
        .otherwise(F.array(F.struct(F.lit(1).alias("k"), report.alias("line"))))
    exploded = walked.select("idx", F.explode(items).alias("e")).select("idx", "e.k", "e.line")
    numbered = gap_free_index(exploded, ["idx", "k"], "line_no")
    return numbered.select(F.col("line_no").cast("bigint"), "line")


PROCESSED, IN_SUSPENSE, IGNORED = "Processed", "In Suspense", "Ignored"


def control_lines(lines: DataFrame) -> DataFrame:
    """Well-formed Control lines of arrived manifests with their arrival time."""
    tl = folder_lines(lines, "transfer").withColumn("f", F.split("line", r"\|", -1))
    c = tl.filter((F.col("f").getItem(0) == "Control") & (F.size("f") == 11))
    return c.select("file_path", "line_no", "arrived_at",
                    *[F.col("f").getItem(i + 1).alias(n) for i, n in enumerate(CONTROL_FIELDS)
                      if n not in DATE_FIELDS and n != "total"])


def triage_feed_controls(controls: DataFrame, groups: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each control line, in order of the checks: an unknown customer, an
    invoice held by another account, or an invoice named by several controls
    with different accounts goes to suspense; the rest are processed (their
    account and invoice are upserted)."""
    known = groups.select(F.upper(F.trim("source_group_id")).alias("_g")).distinct().withColumn("_known", F.lit(True))
    held = invoices.groupBy(F.trim("invoice_no").alias("_inv")).agg(
        F.min(F.trim("account_no")).alias("_held_acc"), F.max(F.trim("account_no")).alias("_held_acc2"))
    dup = controls.groupBy(F.trim("invoice_no").alias("_inv")).agg(
        F.count_distinct(F.trim("account_no")).alias("_accounts"))
    j = (controls.join(known, F.upper(F.trim(controls.customer)) == known._g, "left")
         .join(held, F.trim(controls.invoice_no) == held._inv, "left").drop("_inv")
         .join(dup, F.trim(controls.invoice_no) == dup._inv, "left"))
    acct = F.trim("account_no")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown customer"))
              .when(F.col("_held_acc").isNotNull() & ((F.col("_held_acc") != acct) | (F.col("_held_acc2") != acct)),
                    F.lit("invoice held by another account"))
              .when(F.col("_accounts") > 1, F.lit("duplicate invoice")))
    return j.select("file_path", "line_no", "arrived_at", "customer", "invoice_no", "account_no",
                    F.when(reason.isNull(), F.lit(PROCESSED)).otherwise(F.lit(IN_SUSPENSE)).alias("status"),
                    reason.alias("reason"))


def _report_checks(reports: DataFrame, stored: DataFrame) -> DataFrame:
    names = stored.groupBy(F.col("name").alias("file_name")).agg(F.count(F.lit(1)).alias("_copies"))
    return reports.join(names, "file_name", "left")


def triage_feed_reports(reports: DataFrame, stored: DataFrame, invoices: DataFrame,
                        controls: DataFrame) -> DataFrame:
    """Each report line, in order of the checks: its file missing from
    storage, its invoice unknown (neither held nor created by a processed
    control), or several stored attachments with its name go to suspense;
    the rest are processed.  ``.zip`` files are CDR items, others reports."""
    known = (invoices.select(F.trim("invoice_no").alias("_inv"))
             .unionByName(controls.filter(F.col("status") == PROCESSED).select(F.trim("invoice_no").alias("_inv")))
             .distinct().withColumn("_has_invoice", F.lit(True)))
    j = _report_checks(reports, stored).join(known, F.trim(reports.invoice_no) == known._inv, "left")
    reason = (F.when(F.col("_copies").isNull(), F.lit("file missing"))
              .when(F.col("_has_invoice").isNull(), F.lit("invoice missing"))
              .when(F.col("_copies") > 1, F.lit("several attachments")))
    return j.select("file_path", "line_no", "invoice_no", "file_name",
                    F.when(F.lower("file_name").endswith(".zip"), F.lit("cdr")).otherwise(F.lit("report"))
                    .alias("item_type"),
                    F.when(reason.isNull(), F.lit(PROCESSED)).otherwise(F.lit(IN_SUSPENSE)).alias("status"),
                    reason.alias("reason"))


def retry_suspense(reports: DataFrame, arrivals: DataFrame, stored: DataFrame, invoices: DataFrame,
                   controls: DataFrame) -> DataFrame:
    """Outstanding reports re-evaluated at every run after they arrive.

    Each run evaluates all outstanding controls, then all outstanding
    reports, so a report whose invoice arrives later (by a processed
    control) succeeds at the first run at or after both arrivals.  Set-based:
    the invoice's availability time is the earliest arrival of a processed
    control naming it (or always, if held), and the report resolves at the
    later of that and its own arrival.
    """
    held = invoices.select(F.trim("invoice_no").alias("_inv")).distinct().withColumn(
        "_available", F.lit(None).cast("timestamp")).withColumn("_held", F.lit(True))
    by_control = (controls.filter(F.col("status") == PROCESSED)
                  .groupBy(F.trim("invoice_no").alias("_inv"))
                  .agg(F.min("arrived_at").alias("_available")).withColumn("_held", F.lit(False)))
    avail = held.unionByName(by_control).groupBy("_inv").agg(
        F.max(F.col("_held").cast("int")).alias("_held"), F.min("_available").alias("_available"))
    r = _report_checks(reports.join(arrivals, "file_path"), stored).join(
        avail, F.trim(reports.invoice_no) == avail._inv, "left")
    has_file = F.col("_copies").isNotNull() & (F.col("_copies") == 1)
    inv_ready = (F.col("_held") == 1) | (F.col("_available").isNotNull())
    ready_at = F.when(F.col("_held") == 1, F.col("arrived_at")).otherwise(
        F.greatest(F.col("arrived_at"), F.col("_available")))
    first_ok = has_file & ((F.col("_held") == 1) | (F.col("_available") <= F.col("arrived_at")))
    final_ok = has_file & inv_ready
    return r.select("file_path", "line_no", "invoice_no", "file_name", "arrived_at",
                    F.when(F.coalesce(first_ok, F.lit(False)), F.lit(PROCESSED)).otherwise(F.lit(IN_SUSPENSE))
                    .alias("first_status"),
                    F.when(F.coalesce(final_ok, F.lit(False)), F.lit(PROCESSED)).otherwise(F.lit(IN_SUSPENSE))
                    .alias("final_status"),
                    F.when(F.coalesce(final_ok, F.lit(False)), ready_at).alias("resolved_at"))


def update_account_register(accounts: DataFrame, lines: DataFrame) -> DataFrame:
    """The account register after the landed manifests.

    An account's newest Control line gives its name and currency, so the order
    in which manifests are handled does not matter.  A number that the register
    holds more than once is a conflict and stays as it is.
    """
    shown = lambda name, currency: F.struct(F.trim(name).alias("name"), F.upper(F.trim(currency)).alias("currency"))
    held = (accounts.groupBy(F.trim("account_no").alias("account_no"))
            .agg(F.count("*").alias("copies"), F.min_by(shown("account_name", "currency"), "account_id").alias("old")))
    fields = folder_lines(lines, "transfer").withColumn("f", F.split("line", r"\|", -1)).where("f[0] = 'Control' AND size(f) = 11")
    at = {name: F.col("f")[i] for i, name in enumerate(CONTROL_FIELDS, 1)}
    newest = (fields.groupBy(F.trim(at["account_no"]).alias("account_no"))
              .agg(F.max_by(shown(at["account_name"], at["currency"]), F.struct("arrived_at", "file_path", "line_no")).alias("new")))
    both = held.join(newest, "account_no", "full").where("account_no <> ''")
    outcome = F.expr("""CASE WHEN copies > 1 THEN 'conflict' WHEN copies IS NULL THEN 'created'
                        WHEN new IS NOT NULL THEN 'updated' ELSE 'unchanged' END""")
    value = lambda field: F.when(F.col("copies") > 1, F.col(f"old.{field}")).otherwise(
        F.coalesce(F.nullif(F.col(f"new.{field}"), F.lit("")), F.col(f"old.{field}")))
    return both.select("account_no", value("name").alias("account_name"), value("currency").alias("currency"), outcome.alias("outcome"))


def update_attachment_register(attachments: DataFrame, lines: DataFrame) -> DataFrame:
    """The register of invoice documents after the landed manifests.

    A document is an invoice and a file name.  Its newest Report line gives the tax
    point, and the location of a document not held before.  One that the register
    holds more than once is a conflict and stays as it is."""
    key = ["invoice_no", "file_name"]
    held = (attachments.groupBy(F.trim("invoice_no").alias("invoice_no"), F.trim("file_name").alias("file_name"))
            .agg(F.count("*").alias("copies"), F.min_by(F.struct("tax_point", "location"), "attachment_id").alias("old")))
    reports, _ = read_transfer_manifest(lines)
    arrivals = lines.groupBy("file_path").agg(F.max("arrived_at").alias("arrived_at"))
    place = F.concat_ws("/", *(F.trim(c) for c in ("customer", "account_no", "invoice_no", "file_name")))
    newest = (reports.join(arrivals, "file_path").withColumn("location", place)
              .groupBy(*(F.trim(c).alias(c) for c in key))
              .agg(F.max_by(F.struct("tax_point", "location"), F.struct("arrived_at", "file_path", "line_no")).alias("new")))
    both = held.join(newest, key, "full").where("invoice_no <> '' AND file_name <> ''")
    outcome = F.expr("""CASE WHEN copies > 1 THEN 'conflict' WHEN copies IS NULL THEN 'created'
                        WHEN new IS NOT NULL THEN 'updated' ELSE 'unchanged' END""")
    return both.select(
        *key, F.when(F.endswith("file_name", F.lit(".zip")), "cdr").otherwise("report").alias("item_type"),
        F.when(F.col("copies") > 1, F.col("old.tax_point")).otherwise(F.coalesce("new.tax_point", "old.tax_point")).alias("tax_point"),
        F.when(F.col("copies").isNull(), F.col("new.location")).otherwise(F.col("old.location")).alias("location"),
        outcome.alias("outcome"))


def stored_register(state: StoredTables, table: str, rows: DataFrame, key: list[str],
                    update: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Bring a stored register up to date and return each row's outcome.

    ``rows``, whose last column is a row number, fill the register the first time.
    Only slices with created or updated rows are written again; conflicts stay."""
    number = rows.columns[-1]
    if not state.holds(table):
        state.merge(table, rows.withColumns({name: F.trim(name) for name in key}), key, "first load")
    checkpoint_dir(state.spark)
    register = update(state.read(table, "")).checkpoint()
    changed = register.where(F.col("outcome").isin("created", "updated")).withColumn(number, F.lit(0).cast("long"))
    state.merge(table, changed.select(*rows.columns), key, "transfer manifests")
    return register
