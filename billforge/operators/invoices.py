"""Invoices and their charges: classification, rollup and reconciliation.

An invoice is a ``bills`` row of document kind ``INV`` identified by
``(source_group_id, invoice_no)``.  Its header is the row extracted last
(ties: highest ``bill_id``), and its product comes from the source system:
``VSRC`` is switched voice, ``CSRC`` leased circuits.

Every source charge of an invoice gets a type code, a bucket and a rollup
class (the charge-class table below).  Circuit invoices carry only installs,
rentals and sundries.  The rollup sums buckets per invoice; because bucket
membership does not depend on the product, charges are pre-aggregated per
invoice *before* they meet the invoice headers, so a hot invoice or group is
reduced by map-side partial aggregation instead of being shuffled row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billforge.functions.joins import first_by
from billforge.functions.money import money, nz
from billforge.functions.text import code

VOICE = "VOICE"
CIRCUIT = "CIRCUIT"

# Source system code → product.
SOURCE_PRODUCTS = {"VSRC": VOICE, "CSRC": CIRCUIT}

# Charge kind → (voice type code, circuit type code, bucket).  The authcode
# kind splits on its description: text starting ``AUTH`` is an authcode
# charge, anything else a special charge.
CHARGE_CLASSES = {
    "install": ("VINS", "PINS", "install"),
    "rental": ("VREN", "PREN", "rental"),
    "easy_quarterly": (None, None, "easy_quarterly"),
    "callink": ("VCAL", None, "callink"),
    "vpn": ("VVPN", None, "vpn"),
    "call": ("VPST", None, "call"),
    "easy_usage": ("VESY", None, "easy_usage"),
    "authcode": ("VATH", None, "authcode"),
    "sundry": ("VSUN", "PSUN", "sundry"),
    "volume_discount": ("VVOL", None, "source_discount"),
}
SPECIAL_CODE = "VSPE"

# Kinds a circuit invoice keeps.
CIRCUIT_KINDS = ("install", "rental", "sundry")

# Bucket → rollup class.
ROLLUPS = {
    "install": "one_off",
    "rental": "recurring",
    "easy_quarterly": "recurring",
    "callink": "usage",
    "vpn": "usage",
    "call": "usage",
    "easy_usage": "usage",
    "authcode": "usage",
    "special": "misc",
    "sundry": "misc",
    "source_discount": "source_discount",
}

BUCKETS = ("install", "rental", "easy_quarterly", "callink", "vpn", "call",
           "easy_usage", "authcode", "special", "sundry", "source_discount")
ROLLUP_TOTALS = ("one_off", "recurring", "usage", "misc")

INVOICE_KEY = ["source_group_id", "invoice_no"]


def _case(subject: str, mapping: dict[str, str], default: str = "NULL") -> str:
    arms = " ".join(f"WHEN {subject} = '{k}' THEN {v}" for k, v in mapping.items())
    return f"CASE {arms} ELSE {default} END"


def _quoted(v: str | None) -> str:
    return "NULL" if v is None else f"'{v}'"


# SQL text of the classification expressions, generated once from the tables
# above so each use is a single built-in expression.
PRODUCT_SQL = _case("upper(trim(source_system))", {k: _quoted(v) for k, v in SOURCE_PRODUCTS.items()})
KIND_SQL = "lower(trim(charge_kind))"
BUCKET_SQL = _case("kind", {
    k: ("CASE WHEN coalesce(startswith(trim(description), 'AUTH'), false) THEN 'authcode' ELSE 'special' END"
        if k == "authcode" else _quoted(b)) for k, (_, _, b) in CHARGE_CLASSES.items()})
AMOUNT_SQL = ("CAST(coalesce(amount, 0) + CASE WHEN kind IN ('call', 'easy_usage') THEN coalesce(prev_amount, 0) "
              "WHEN kind = 'easy_quarterly' THEN coalesce(discount, 0) ELSE 0 END AS decimal(18,2))")
TYPE_CODE_SQL = _case("bucket", {
    **{b: (f"CASE WHEN product = '{CIRCUIT}' THEN {_quoted(cc)} ELSE {_quoted(vc)} END")
       for _, (vc, cc, b) in CHARGE_CLASSES.items()},
    "special": _quoted(SPECIAL_CODE)})
ROLLUP_SQL = _case("bucket", {b: _quoted(r) for b, r in ROLLUPS.items()})


def product_of(source_system) -> F.Column:
    """Product of a source system code (null when unknown)."""
    c = code(source_system)
    expr = F.lit(None).cast("string")
    for src, product in reversed(list(SOURCE_PRODUCTS.items())):
        expr = F.when(c == src, F.lit(product)).otherwise(expr)
    return expr


def distinct_bills(bills: DataFrame) -> DataFrame:
    """Bills with exact repeats removed (repeats share their ``bill_id``)."""
    return first_by(bills, ["bill_id"], ["bill_id"])


def invoice_headers(bills: DataFrame) -> DataFrame:
    """One row per invoice: the header row and its product.

    Columns of ``bills`` plus ``product``; invoices with an unknown source
    system keep a null product.
    """
    inv = bills.filter("upper(trim(doc_kind)) = 'INV'")
    header = first_by(inv, INVOICE_KEY, [F.desc("extracted_at"), F.desc("bill_id")])
    return header.selectExpr("*", f"{PRODUCT_SQL} AS product")


# How many charges a task sorts at most, so that its memory does not follow the input.
CHARGES_PER_TASK = 500_000


def distinct_charges(charges: DataFrame) -> DataFrame:
    """One row per ``charge_id``: its latest extracted row.  Rows without a time
    of extraction do not count."""
    tasks = -(-charges.count() // CHARGES_PER_TASK)
    few = tasks <= charges.sparkSession.sparkContext.defaultParallelism
    return first_by(charges.where("extracted_at IS NOT NULL"), ["charge_id"], [F.desc("extracted_at")], None if few else tasks)


def annotate_charges(charges: DataFrame, buckets: tuple[str, ...] = BUCKETS) -> DataFrame:
    """Deduplicated charges with ``kind``, ``bucket`` and signed ``charge_amount``.

    Independent of the invoice, so it can run before any join.  The kind is told
    first, so texts that only it needs are not shuffled.  Charges outside of ``buckets``
    are left out, but may be the latest copy of one inside: their id and time are
    sorted with the others.
    """
    with_kind = charges.selectExpr("*", f"{KIND_SQL} AS kind")
    classed = with_kind.selectExpr("*", f"{BUCKET_SQL} AS bucket", f"{AMOUNT_SQL} AS charge_amount")
    if buckets != BUCKETS:
        counts = F.col("bucket").isin(*buckets)
        classed = classed.select(*[c if c in ("charge_id", "extracted_at") else F.when(counts, F.col(c)).alias(c) for c in classed.columns])
    return distinct_charges(classed).filter("bucket IS NOT NULL")


# What the classification reads, and what it needs of an invoice's header.
CLASS_COLUMNS = ("charge_id", *INVOICE_KEY, "charge_kind", "description", "amount", "prev_amount", "discount", "extracted_at")
HEADER_COLUMNS = (*INVOICE_KEY, "bill_id", "doc_kind", "source_system", "extracted_at")


def classify_charges(bills: DataFrame, charges: DataFrame) -> DataFrame:
    """Every source charge of an invoice with its type code, bucket, rollup
    and signed amount.

    One row per ``charge_id`` on an invoice with a known product; circuit
    invoices keep only installs, rentals and sundries and unknown kinds drop.
    """
    return classified_charge_rows(bills, charges.select(*CLASS_COLUMNS)).selectExpr(
        "charge_id", "source_group_id", "invoice_no", "product", "type_code", "bucket",
        "rollup", "charge_amount AS amount")


def classified_charge_rows(bills: DataFrame, charges: DataFrame,
                           headers: DataFrame | None = None) -> DataFrame:
    """Classified charges with all their source columns plus the invoice's
    header fields (``product``, ``bill_ref``, ``bill_date`` as
    ``header_bill_date``, ``account_no`` as ``header_account_no``)."""
    heads = headers if headers is not None else invoice_headers(
        bills.select(*HEADER_COLUMNS, "bill_ref", "bill_date", "account_no"))
    heads = heads.filter("product IS NOT NULL").selectExpr(
        *INVOICE_KEY, "product", "bill_ref", "bill_date AS header_bill_date",
        "account_no AS header_account_no")
    circuit_kinds = ", ".join(f"'{k}'" for k in CIRCUIT_KINDS)
    rows = (annotate_charges(charges).join(heads, INVOICE_KEY, "inner")
            .filter(f"product <> '{CIRCUIT}' OR kind IN ({circuit_kinds})"))
    return rows.selectExpr("*", f"{TYPE_CODE_SQL} AS type_code", f"{ROLLUP_SQL} AS rollup")


def _bucket_sums(charges: DataFrame, buckets: tuple[str, ...]) -> DataFrame:
    """Per invoice key: the exact sum of each of the buckets in hundredths and the charge
    counts, computed before any join (partial aggregation absorbs hot keys).

    Whole numbers are added many times faster than wide decimals and take less memory."""
    circuit_buckets = ", ".join(f"'{CHARGE_CLASSES[k][2]}'" for k in CIRCUIT_KINDS)
    aggs = [f"sum(CASE WHEN bucket = '{b}' THEN units END) AS {b}" for b in buckets]
    aggs += ["count(1) AS _n_all", f"count(CASE WHEN bucket IN ({circuit_buckets}) THEN 1 END) AS _n_circuit"]
    rows = annotate_charges(charges.select(*CLASS_COLUMNS), buckets).selectExpr(
        *INVOICE_KEY, "bucket", "CAST(charge_amount * 100 AS bigint) AS units")
    return rows.groupBy(*INVOICE_KEY).agg(*[F.expr(a) for a in aggs])


def invoice_rollup(bills: DataFrame, charges: DataFrame,
                   headers: DataFrame | None = None, keep_header: bool = False, circuits_only: bool = False) -> DataFrame:
    """Sum each invoice's classified charges into its buckets and its one-off,
    recurring, usage and misc totals.

    One row per invoice with a product, also when it has no charges (zeros).
    ``keep_header`` adds the header columns (``bill_ref``, ``account_no``,
    ``bill_date``, ``net``, ``vat``, ``total``, ``bill_id``, ...).
    ``circuits_only`` tells that all ``headers`` are of circuit invoices, so that
    charges which these don't carry need not be summed.
    """
    if headers is None:
        headers = invoice_headers(bills if keep_header else bills.select(*HEADER_COLUMNS))
    heads = headers.filter("product IS NOT NULL")
    summed = tuple(CHARGE_CLASSES[k][2] for k in CIRCUIT_KINDS) if circuits_only else BUCKETS
    joined = heads.join(_bucket_sums(charges, summed), INVOICE_KEY, "left")
    circuit = f"product = '{CIRCUIT}'"
    bucket_cols = []
    for b in BUCKETS:
        kept = f"coalesce({b}, 0)" if b in summed else "0"
        if b not in CIRCUIT_KINDS:
            kept = f"CASE WHEN {circuit} THEN 0 ELSE {kept} END"
        bucket_cols.append(f"CAST({kept} * 0.01BD AS decimal(18,2)) AS {b}")
    header_cols = [c for c in heads.columns if c not in (*INVOICE_KEY, "product")] if keep_header else []
    step = joined.selectExpr(
        *INVOICE_KEY, "product", *bucket_cols,
        f"CAST(coalesce(CASE WHEN {circuit} THEN _n_circuit ELSE _n_all END, 0) AS bigint) AS charge_count",
        *header_cols)
    return step.selectExpr(
        *INVOICE_KEY, "product", *BUCKETS,
        "install AS one_off",
        "CAST(rental + easy_quarterly AS decimal(18,2)) AS recurring",
        "CAST(callink + vpn + call + easy_usage + authcode AS decimal(18,2)) AS usage",
        "CAST(special + sundry AS decimal(18,2)) AS misc",
        "charge_count", *header_cols)


def charges_total(rollup: DataFrame) -> F.Column:
    """one_off + recurring + usage + misc + source_discount of a rollup row."""
    return money(F.col("one_off") + F.col("recurring") + F.col("usage") + F.col("misc")
                 + F.col("source_discount"))


def reconcile_invoices(bills: DataFrame, charges: DataFrame,
                       adjustments: DataFrame | None = None) -> DataFrame:
    """Invoices whose header net differs from the sum of their charge totals
    (exception ``E8``), with both figures and the difference.

    ``adjustments`` (optional, per invoice key: ``adjustment`` and
    ``group_discount``) join the charge side of the comparison as in a full
    ledger load; without it they count as zero.
    """
    roll = invoice_rollup(bills, charges, keep_header=True)
    total = charges_total(roll)
    if adjustments is not None:
        roll = roll.join(adjustments, INVOICE_KEY, "left")
        total = money(total + nz("adjustment") + nz("group_discount"))
    out = (roll.withColumn("charges_total", total)
           .filter(F.col("net") != F.col("charges_total"))
           .select(*INVOICE_KEY, "account_no", money("net").alias("net"), "charges_total",
                   money(F.col("net") - F.col("charges_total")).alias("difference"),
                   F.lit("E8").alias("type")))
    return out
