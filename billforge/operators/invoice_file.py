"""Fixed-width invoice files: structure check, parent context, charges and
block totals.

A file is ``AAAA``, then blocks ``1000 … 9999``, then ``ZZZZ``; the first four
characters of a line give its record type.  Inside a block a ``3110`` line
names the circuit of the charge lines after it.  Only blocks closed before
the file's first structure error are loaded; the rest are rejected.

Line order matters, so the order-dependent steps are windows partitioned by
file and ordered by line number: each file is processed by one task as a
sorted stream (spilling if it must), and files are spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billforge.operators.landed import fixed, folder_lines

# Structure errors, in the order that decides between errors on one line.
NO_HEADER = "no header"
HEADER_REPEATED = "header repeated"
BAD_BLOCK_START = "bad block start"
NO_TRAILER = "no trailer"

NO_MAPPING = "NO MAPPING RECORD"

# Charge record types → ledger charge code.
CHARGE_CODES = {"3210": "PREN", "3231": "PREN", "3320": "PUSG", "3361": "PUSG",
                "3270": "PINS", "3281": "PINS"}
CREDIT_TYPES = ("3231", "3361", "3281")

# Field offsets of each charge record, [start, end).
FIELDS = {
    "3210": {"description": (6, 86), "start": (86, 94), "end": (94, 102), "units": (126, 132),
             "amount": (132, 151)},
    "3320": {"description": (12, 92), "start": (92, 100), "end": (100, 108), "amount": (114, 132)},
    "3270": {"description": (6, 86), "start": (86, 94), "units": (118, 124), "amount": (124, 142)},
    "credit": {"description": (14, 94), "start": (254, 262), "amount": (268, 286)},
}
INVOICE_FIELDS = {"account_no": (827, 874), "invoice_ref": (971, 995), "start": (1065, 1073)}
CIRCUIT_FIELD = (234, 253)


def invoice_lines(lines: DataFrame) -> DataFrame:
    """Distinct invoice-file lines with their record type."""
    return folder_lines(lines, "invoice").withColumn("rec", F.substring("line", 1, 4))


def _errors(lines: DataFrame) -> DataFrame:
    """Per line: the structure error it raises, if any (with its priority)."""
    w = Window.partitionBy("file_path").orderBy("line_no")
    marked = (lines
              .withColumn("_prev", F.lag("rec").over(w))
              .withColumn("_rank", F.row_number().over(w))
              .withColumn("_next", F.lead("line_no").over(w)))
    first = F.col("_rank") == 1
    last = F.col("_next").isNull()
    err = (F.when(first & (F.col("rec") != "AAAA"), F.lit(1))
           .when(~first & (F.col("rec") == "AAAA"), F.lit(2))
           .when(F.col("_prev").isin("AAAA", "9999") & ~F.col("rec").isin("1000", "ZZZZ"), F.lit(3))
           .when(last & (F.col("rec") != "ZZZZ"), F.lit(4)))
    return marked.withColumn("_err", err)


REASONS = (NO_HEADER, HEADER_REPEATED, BAD_BLOCK_START, NO_TRAILER)


def _reason(err: F.Column) -> F.Column:
    return F.create_map(*[x for i, r in enumerate(REASONS, 1) for x in (F.lit(i), F.lit(r))])[err]


def check_invoice_file(lines: DataFrame) -> DataFrame:
    """Each invoice file's structure status and its first error."""
    errs = _errors(invoice_lines(lines))
    first = errs.groupBy("file_path").agg(
        F.min(F.when(F.col("_err").isNotNull(), F.struct("line_no", "_err"))).alias("e"))
    return first.select(
        "file_path",
        F.when(F.col("e").isNull(), F.lit("ACCEPTED")).otherwise(F.lit("REJECTED")).alias("status"),
        F.col("e.line_no").alias("error_line_no"),
        _reason(F.col("e._err")).alias("reason"))


def _blocks(lines: DataFrame) -> DataFrame:
    """Lines with their block (line number of its ``1000`` line), the block's
    invoice fields and circuit, and whether the block was closed before the
    file's first error."""
    inv = invoice_lines(lines)
    errs = _errors(inv)
    first_err = errs.groupBy("file_path").agg(
        F.min(F.when(F.col("_err").isNotNull(), F.col("line_no"))).alias("_first_err"))
    w = Window.partitionBy("file_path").orderBy("line_no")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    is_head = F.col("rec") == "1000"
    b = (inv
         .withColumn("block_line_no", F.last(F.when(is_head, F.col("line_no")), True).over(running))
         .withColumn("_prev_close", F.last(F.when(F.col("rec") == "9999", F.col("line_no")), True).over(before))
         .withColumn("account_no", F.last(F.when(is_head, F.expr(fixed("line", *INVOICE_FIELDS["account_no"]))),
                                           True).over(running))
         .withColumn("invoice_ref", F.last(F.when(is_head, F.expr(fixed("line", *INVOICE_FIELDS["invoice_ref"]))),
                                            True).over(running))
         .withColumn("block_start", F.last(F.when(is_head, F.expr(fixed("line", *INVOICE_FIELDS["start"]))),
                                            True).over(running)))
    in_block = F.col("block_line_no").isNotNull() & (
        F.col("_prev_close").isNull() | (F.col("_prev_close") < F.col("block_line_no")))
    b = b.filter(in_block)
    wb = Window.partitionBy("file_path", "block_line_no").orderBy("line_no") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    circuit_text = F.expr(fixed("line", *CIRCUIT_FIELD))
    b = b.withColumn("internal_ref", F.last(F.when(F.col("rec") == "3110", circuit_text), True).over(wb))
    closes = (b.filter(F.col("rec") == "9999")
              .groupBy("file_path", "block_line_no").agg(F.min("line_no").alias("close_line_no")))
    closed = (closes.join(first_err, "file_path", "left")
              .filter(F.col("_first_err").isNull() | (F.col("close_line_no") < F.col("_first_err")))
              .select("file_path", "block_line_no"))
    return b.join(closed, ["file_path", "block_line_no"], "left_semi")


def loaded_blocks(lines: DataFrame) -> DataFrame:
    """One row per loadable block: file, block line, account, invoice and start text."""
    b = _blocks(lines)
    return (b.filter(F.col("rec") == "1000")
            .select("file_path", "block_line_no", "account_no", "invoice_ref", "block_start"))


def _num(text: str, dtype: str) -> F.Column:
    return F.expr(f"try_cast({text} AS {dtype})")


def _date(text: str) -> F.Column:
    return F.to_date(F.expr(f"try_to_timestamp({text}, 'ddMMyyyy')"))


def read_invoice_file(lines: DataFrame, mappings: DataFrame) -> DataFrame:
    """Charge records of loadable blocks, each with its invoice, account and
    mapped circuit (``NO MAPPING RECORD`` when unknown; brackets removed)."""
    return _charge_rows(_blocks(lines), mappings).drop("block_line_no")


def block_charges(lines: DataFrame, mappings: DataFrame) -> DataFrame:
    """The same rows with their block's line number and key in the ledger."""
    return _charge_rows(_blocks(lines), mappings).withColumn("source_key", F.concat_ws("/", "file_path", "block_line_no"))


def _charge_rows(blocks: DataFrame, mappings: DataFrame) -> DataFrame:
    b = blocks.filter(F.col("rec").isin(*CHARGE_CODES))
    circuits = (mappings.filter(F.lower(F.trim("kind")) == "circuit")
                .groupBy(F.col("source_code").alias("internal_ref"))
                .agg(F.min_by("target_code", "map_id").alias("_target")))
    b = b.join(circuits, "internal_ref", "left")
    mapped = F.when(F.col("internal_ref").isNull(), F.lit(None)).otherwise(
        F.translate(F.coalesce(F.col("_target"), F.lit(NO_MAPPING)), "[]", ""))

    def by_type(field: str, make) -> F.Column:
        expr = F.lit(None)
        for rec, layout in (("3210", FIELDS["3210"]), ("3320", FIELDS["3320"]), ("3270", FIELDS["3270"])):
            if field in layout:
                expr = F.when(F.col("rec") == rec, make(fixed("line", *layout[field]))).otherwise(expr)
        if field in FIELDS["credit"]:
            expr = F.when(F.col("rec").isin(*CREDIT_TYPES),
                          make(fixed("line", *FIELDS["credit"][field]))).otherwise(expr)
        return expr

    codes = F.create_map(*[x for k, v in CHARGE_CODES.items() for x in (F.lit(k), F.lit(v))])
    one_date = F.col("rec").isin("3270", *CREDIT_TYPES)
    start = by_type("start", _date)
    end = F.when(one_date, start).otherwise(by_type("end", _date))
    quantity = F.when(F.col("rec").isin(*CREDIT_TYPES), F.lit(1).cast("bigint")) \
        .otherwise(by_type("units", lambda t: _num(t, "bigint")))
    return b.select(
        "file_path", "block_line_no", "line_no", "invoice_ref", "account_no", mapped.alias("circuit_ref"),
        codes[F.col("rec")].alias("charge_code"),
        by_type("description", F.expr).cast("string").alias("description"),
        start.alias("start_date"), end.alias("end_date"), quantity.cast("bigint").alias("quantity"),
        by_type("amount", lambda t: _num(t, "decimal(18,2)")).cast("decimal(18,2)").alias("amount"))


def _account_map(mappings: DataFrame) -> DataFrame:
    return (mappings.filter(F.lower(F.trim("kind")) == "account")
            .groupBy(F.trim("source_code").alias("account_no"))
            .agg(F.min_by(F.struct("target_code", "group_id", "invoice_prefix"), "map_id").alias("m")))


def file_invoice_totals(lines: DataFrame, mappings: DataFrame, vat_rate) -> DataFrame:
    """Totals of each loadable, mapped block: net, VAT (amount × rate, not
    rounded), gross, and one-off, recurring and usage amounts."""
    all_blocks = _blocks(lines)
    blocks = (all_blocks.filter(F.col("rec") == "1000")
              .select("file_path", "block_line_no", "account_no", "invoice_ref", "block_start")
              .join(_account_map(mappings), "account_no", "inner"))
    rate = F.lit(vat_rate).cast("decimal(6,3)")
    amt = F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,2)"))
    per_block = (_charge_rows(all_blocks, mappings)
                 .groupBy("file_path", "block_line_no")
                 .agg(F.sum(amt).alias("_net"), F.sum(amt * rate).alias("_vat"),
                      F.sum(F.when(F.col("charge_code") == "PINS", amt)).alias("_one_off"),
                      F.sum(F.when(F.col("charge_code") == "PREN", amt)).alias("_recurring"),
                      F.sum(F.when(F.col("charge_code") == "PUSG", amt)).alias("_usage")))
    zero2 = F.lit(0).cast("decimal(18,2)")
    out = blocks.join(per_block, ["file_path", "block_line_no"], "left")
    net = F.coalesce(F.col("_net"), zero2).cast("decimal(18,2)")
    vat = F.coalesce(F.col("_vat"), zero2).cast("decimal(18,5)")
    start = _date(fixed("block_start", 0, 8))
    return out.select(
        "file_path", "block_line_no", "invoice_ref", "account_no",
        F.col("m.group_id").alias("group_id"), F.col("m.invoice_prefix").alias("invoice_prefix"),
        F.add_months(F.trunc(start, "month"), 1).alias("period"),
        net.alias("net"), vat.alias("vat"), (net + vat).cast("decimal(18,5)").alias("gross"),
        F.coalesce(F.col("_one_off"), zero2).cast("decimal(18,2)").alias("one_off"),
        F.coalesce(F.col("_recurring"), zero2).cast("decimal(18,2)").alias("recurring"),
        F.coalesce(F.col("_usage"), zero2).cast("decimal(18,2)").alias("usage"))


def unmapped_file_blocks(lines: DataFrame, mappings: DataFrame) -> DataFrame:
    """Loadable blocks skipped whole because their account has no mapping."""
    b = _blocks(lines)
    per_block = b.groupBy("file_path", "block_line_no").agg(
        F.count(F.when(F.col("rec").isin(*CHARGE_CODES), 1)).alias("charge_lines"),
        F.max(F.when(F.col("rec") == "1000", F.col("account_no"))).alias("account_no"))
    return per_block.join(_account_map(mappings), "account_no", "left_anti").select(
        "file_path", "block_line_no", "account_no", "charge_lines")
