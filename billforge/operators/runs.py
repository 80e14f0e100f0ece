"""Billing runs: which bills a run takes, which rules and VAT rate apply.

Runs, VAT rates and discount rules are small rule tables.  The planner
broadcasts them when their size estimate is under the broadcast threshold,
so a run lookup does not shuffle the bills; beyond it, it shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billforge.functions.dates import OPEN_END, period_ref
from billforge.functions.text import code
from billforge.operators.invoices import CIRCUIT, VOICE, distinct_bills, product_of


def active_runs(runs: DataFrame) -> DataFrame:
    return runs.filter(F.col("active"))


def period_end() -> F.Column:
    """A run's last day; an open run ends at the open end."""
    return F.coalesce(F.col("period_end"), F.lit(OPEN_END).cast("date"))


def run_of_note(notes: DataFrame, runs: DataFrame, *columns: str) -> DataFrame:
    """Credit notes (``docket_no``, ``raised``, ``source_group_id``, ``product``)
    with the active run that books them: of the runs whose period holds the day
    it was raised, the one that began last.  Each note is booked once."""
    r = active_runs(runs).select(
        "run_id", code("source_group_id").alias("_group"), code("product").alias("product"),
        "period_start", period_end().alias("_end"), *columns)
    fitting = (notes.withColumn("_group", code("source_group_id")).join(r, ["_group", "product"])
               .filter(F.col("raised").between(F.col("period_start"), F.col("_end"))))
    latest = Window.partitionBy("_group", "product", "docket_no", "raised").orderBy(F.desc("period_start"), F.desc("run_id"))
    return fitting.withColumn("_latest", F.rank().over(latest)).filter("_latest = 1").drop("_group", "_end", "_latest")


def _run_keys(runs: DataFrame) -> DataFrame:
    return runs.select(
        "run_id", "group_id", F.col("period").alias("run_period"),
        code("product").alias("run_product"), code("source_group_id").alias("run_sgid"),
        F.col("period_start").alias("run_start"),
        period_end().alias("run_end"),
        period_ref(F.col("period_start")).alias("run_ref"),
        F.col("vat_exempt").alias("run_vat_exempt"),
        F.col("extract_type").alias("run_extract_type"))


def select_period_bills(runs: DataFrame, bills: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """For every active run, the invoice rows that belong to its period.

    Voice bills match on their ``MMyy`` reference, circuit bills on a bill
    date inside the period (both ends inclusive, an open end is 2099-12-31).
    One row per (run, bill); a bill may belong to several runs.
    """
    keys = _run_keys(active_runs(runs))
    # Copies are alike, so bills that no run can take are left out before copies are removed.
    billed = (bills.filter(code("doc_kind") == "INV")
              .join(keys, (code("source_group_id") == keys.run_sgid) & (product_of("source_system") == keys.run_product), "left_semi"))
    inv = (distinct_bills(billed)
           .withColumn("bill_product", product_of("source_system"))
           .withColumn("bill_sgid", code("source_group_id")))
    cond = ((inv.bill_sgid == keys.run_sgid) & (inv.bill_product == keys.run_product)
            & (((keys.run_product == VOICE) & (F.trim(inv.bill_ref) == keys.run_ref))
               | ((keys.run_product == CIRCUIT) & inv.bill_date.between(keys.run_start, keys.run_end))))
    joined = inv.join(keys, cond, "inner")
    cols = columns or ["run_id", "bill_id", "invoice_no", "account_no"]
    return joined.select(*cols)


def missing_voice_bills(runs: DataFrame, bills: DataFrame) -> DataFrame:
    """Exception E1 for each active voice run that finds no bills for its period."""
    found = select_period_bills(runs, bills, ["run_id"]).distinct()
    voice = active_runs(runs).filter(code("product") == VOICE)
    return (voice.join(found, "run_id", "left_anti")
            .select("run_id", "group_id", "period", F.lit("E1").alias("type"), F.lit("OPEN").alias("status")))


# What the choice of new invoices needs of the bills that the runs select.
SELECTED_COLUMNS = ["run_id", "bill_id", "invoice_no", "source_group_id", "group_id", "run_product", "run_period", "run_extract_type"]


def new_invoices(runs: DataFrame, bills: DataFrame, selected: DataFrame | None = None,
                 columns: tuple[str, ...] = ("run_id", "bill_id", "invoice_no")) -> DataFrame:
    """Invoices a run takes: a full run keeps all, an incremental run drops
    those a run of the same group and product with an earlier period selects.
    ``selected`` are the runs' bills, if they are at hand."""
    sel = selected if selected is not None else select_period_bills(runs, bills, SELECTED_COLUMNS)
    w = Window.partitionBy("group_id", "run_product", "source_group_id", "invoice_no")
    first_period = F.min("run_period").over(w)
    full = F.coalesce(code("run_extract_type").startswith("F"), F.lit(False))
    return (sel.withColumn("_first", first_period)
            .filter(full | (F.col("run_period") <= F.col("_first")))
            .select(*columns))


def effective_discounts(runs: DataFrame, rules: DataFrame) -> DataFrame:
    """Each run with the discount rules in force on the first day of its
    period (both ends inclusive, a null end is open).  All runs count."""
    r = rules.select(
        "rule_id", F.col("group_id").alias("rule_group_id"), code("product").alias("rule_product"),
        F.trim("code").alias("code"), "category", "seq", "valid_from", "valid_to")
    k = runs.select("run_id", "group_id", code("product").alias("run_product"), "period_start")
    cond = ((k.group_id == r.rule_group_id) & (k.run_product == r.rule_product)
            & (r.valid_from <= k.period_start)
            & (r.valid_to.isNull() | (k.period_start <= r.valid_to)))
    return k.join(r, cond, "inner").select("run_id", "rule_id", "code", "category", "seq")


def vat_rate_as_of(bills: DataFrame, rates: DataFrame) -> DataFrame:
    """The VAT rate in force when each bill was extracted.

    Half-open validity: ``valid_from ≤ t < valid_to`` (null end open).  With
    several matches the latest ``valid_from`` then highest ``rate_id`` wins;
    no match gives 0.  The bill copies are removed by the same aggregate that
    picks the rate, so the lookup costs one shuffle.
    """
    r = rates.select(
        "rate_id", "rate", F.col("valid_from").alias("r_from"), F.col("valid_to").alias("r_to"))
    b = bills.select("bill_id", "extracted_at")
    cond = ((r.r_from <= b.extracted_at) & (r.r_to.isNull() | (r.r_to > b.extracted_at)))
    picked = (b.join(r, cond, "left")
              .groupBy("bill_id")
              .agg(F.max_by("rate", F.struct("r_from", "rate_id")).alias("rate")))
    rate = F.coalesce(F.col("rate"), F.lit(0).cast("decimal(6,3)")).cast("decimal(6,3)")
    return picked.select("bill_id", rate.alias("rate"),
                         (rate * F.lit(1000)).cast("bigint").alias("rate_x1000"))


def rate_at(rates: DataFrame, as_of) -> DataFrame:
    """Rates in force at the single instant ``as_of``: at most one row, the
    latest ``valid_from`` then highest ``rate_id``."""
    t = F.lit(as_of).cast("timestamp")
    live = rates.filter((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))
    return live.agg(F.max_by("rate", F.struct("valid_from", "rate_id")).alias("rate"))


def vat_milli_at(rates: DataFrame, as_of) -> Column:
    """VAT rate at ``as_of`` × 1000 as an integer column (0 when none applies).

    A scalar subquery: Spark evaluates it once and uses the value as a
    constant in every row of the outer plan.
    """
    milli = rate_at(rates, as_of).select((F.col("rate") * 1000).cast("bigint").alias("v")).scalar()
    return F.coalesce(milli, F.lit(0).cast("bigint"))
