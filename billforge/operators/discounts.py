"""Group discounts: eligibility, account and lead-account amounts, slots and
balances.

Units follow the billing rules: amounts in hundredths, shares and rates in
percent × 100, VAT in rate × 1000; ``div`` truncates toward zero.  Account
discounts are computed in thousandths and rounded half away from zero to
hundredths; lead-account discounts are truncated to hundredths.  Rules never
compound: every rule works from the undiscounted bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billforge.functions.money import div, from_units, money, round_half_away, to_units
from billforge.operators.invoices import BUCKETS, INVOICE_KEY, ROLLUP_TOTALS, invoice_headers, invoice_rollup
from billforge.operators.runs import active_runs, effective_discounts, select_period_bills, vat_milli_at
from billforge.session import kept

# Rule category → the rollup column that forms its base.
CATEGORY_BASE = {
    "install": "install", "rental": "rental", "callink": "callink", "vpn": "vpn",
    "call": "call", "easy_usage": "easy_usage", "authcode": "authcode",
    "all_usage": "usage", "special": "special", "sundry": "sundry",
}

AMOUNT_COLS = list(BUCKETS) + list(ROLLUP_TOTALS)


def _base_for(category: F.Column, prefix: str = "") -> F.Column:
    expr = F.lit(None).cast("decimal(18,2)")
    for cat, col in CATEGORY_BASE.items():
        expr = F.when(category == cat, F.col(prefix + col)).otherwise(expr)
    return expr


def run_rules(runs: DataFrame, rules: DataFrame) -> DataFrame:
    """Active runs with their rules in force, the rule terms and run flags."""
    act = active_runs(runs).select("run_id", "vat_exempt", F.col("group_id").alias("run_group_id"))
    eff = effective_discounts(runs, rules).select("run_id", "rule_id")
    terms = rules.select(
        "rule_id", F.trim("code").alias("code"), F.lower(F.trim("category")).alias("category"), "seq",
        "share_pct", "rate_pct", F.trim("lead_account").alias("lead_account"), "has_exclusions",
        F.transform("excluded_accounts", lambda a: F.trim(a)).alias("excluded_accounts"))
    return eff.join(act, "run_id").join(terms, "rule_id")


def run_invoices(runs: DataFrame, bills: DataFrame) -> DataFrame:
    """(run_id, invoice key, trimmed account) for every invoice a run selects."""
    return (select_period_bills(runs, bills, ["run_id", "source_group_id", "invoice_no", "account_no"])
            .withColumn("account_no", F.trim("account_no"))
            .dropDuplicates(["run_id", "source_group_id", "invoice_no"]))


def eligible_accounts(runs: DataFrame, bills: DataFrame, rules: DataFrame,
                      rr: DataFrame | None = None, invoices: DataFrame | None = None) -> DataFrame:
    """Per run and rule, the distinct accounts on the run's invoices that the
    rule may discount: not the rule's lead account, and not an excluded
    account when the rule's exclusion flag is set."""
    rr = rr if rr is not None else run_rules(runs, rules)
    invoices = invoices if invoices is not None else run_invoices(runs, bills)
    accounts = invoices.select("run_id", "account_no").distinct()
    pairs = accounts.join(rr, "run_id")
    excluded = F.col("has_exclusions") & F.coalesce(
        F.array_contains("excluded_accounts", F.col("account_no")), F.lit(False))
    is_lead = F.col("lead_account").eqNullSafe(F.col("account_no"))
    return pairs.filter(~excluded & ~is_lead)


def _account_totals(runs: DataFrame, bills: DataFrame, charges: DataFrame,
                    invoices: DataFrame | None = None, rollup: DataFrame | None = None) -> DataFrame:
    """Per run and account: every bucket and rollup total over its invoices."""
    roll = (rollup if rollup is not None else invoice_rollup(bills, charges)).select(*INVOICE_KEY, *AMOUNT_COLS)
    sel = invoices if invoices is not None else run_invoices(runs, bills)
    joined = sel.join(roll, INVOICE_KEY, "inner")
    return joined.groupBy("run_id", "account_no").agg(
        *[money(F.sum(c)).alias(c) for c in AMOUNT_COLS])


def _vat_milli(exempt: F.Column, v: F.Column) -> F.Column:
    return F.when(F.coalesce(exempt, F.lit(False)), F.lit(0)).otherwise(v)


def account_discounts(runs: DataFrame, bills: DataFrame, charges: DataFrame, rules: DataFrame,
                      rates: DataFrame, as_of, totals: DataFrame | None = None,
                      rr: DataFrame | None = None, invoices: DataFrame | None = None) -> DataFrame:
    """Each eligible account's discount per run and rule.

    ``n = -(base × w × r) div 10^7`` and ``t = n × v div 1000`` in
    thousandths, then each rounded half away from zero to hundredths.
    A zero base gives no row.
    """
    rr = rr if rr is not None else run_rules(runs, rules)
    totals = totals if totals is not None else _account_totals(runs, bills, charges)
    elig = eligible_accounts(runs, bills, rules, rr, invoices)
    v = vat_milli_at(rates, as_of)
    rows = elig.join(totals, ["run_id", "account_no"], "inner")
    base = _base_for(F.col("category"))
    w = to_units(F.col("share_pct"), 2)
    r = to_units(F.col("rate_pct"), 2)
    n = div(-(to_units(F.col("base"), 2) * w * r), 10 ** 7)
    t = div(F.col("_n") * _vat_milli(F.col("vat_exempt"), v), 1000)
    out = (rows.withColumn("base", money(base))
           .filter(F.col("base").isNotNull() & (F.col("base") != 0))
           .withColumn("_n", n)
           .withColumn("_t", t)
           .withColumn("net", money(round_half_away(from_units(F.col("_n"), 3), 2)))
           .withColumn("vat", money(round_half_away(from_units(F.col("_t"), 3), 2)))
           .withColumn("gross", money(F.col("net") + F.col("vat"))))
    return out.select("run_id", "rule_id", "account_no", "code", "base", "net", "vat", "gross", "seq")


def lead_account_discounts(runs: DataFrame, bills: DataFrame, charges: DataFrame, rules: DataFrame,
                           rates: DataFrame, as_of, totals: DataFrame | None = None,
                           rr: DataFrame | None = None, invoices: DataFrame | None = None) -> DataFrame:
    """The group-wide discount a rule with a lead account gives that lead.

    The base is the rule's bucket over all the run's invoices, less the lead's
    own once when the lead is excluded.  ``net = -(base × w × r) div 10^8``
    and ``vat = net × v div 1000``, both truncated hundredths.  The discount
    lands on the lead's lowest invoice number in the run; a lead with no
    invoice fails.
    """
    rr = rr if rr is not None else run_rules(runs, rules)
    lead_rules = rr.filter(F.col("lead_account").isNotNull())
    totals = totals if totals is not None else _account_totals(runs, bills, charges)
    run_totals = totals.groupBy("run_id").agg(*[money(F.sum(c)).alias("run_" + c) for c in AMOUNT_COLS])
    lead_totals = totals.select("run_id", F.col("account_no").alias("lead_account"),
                                *[F.col(c).alias("lead_" + c) for c in AMOUNT_COLS])
    lead_invoice = ((invoices if invoices is not None else run_invoices(runs, bills))
                    .groupBy("run_id", F.col("account_no").alias("lead_account"))
                    .agg(F.min("invoice_no").alias("invoice_no")))
    v = vat_milli_at(rates, as_of)
    rows = (lead_rules.join(run_totals, "run_id", "left")
            .join(lead_totals, ["run_id", "lead_account"], "left")
            .join(lead_invoice, ["run_id", "lead_account"], "left"))
    lead_excluded = F.col("has_exclusions") & F.coalesce(
        F.array_contains("excluded_accounts", F.col("lead_account")), F.lit(False))
    run_base = F.coalesce(_base_for(F.col("category"), "run_"), F.lit(0))
    lead_base = F.coalesce(_base_for(F.col("category"), "lead_"), F.lit(0))
    base = money(F.when(lead_excluded, run_base - lead_base).otherwise(run_base))
    applied = F.col("invoice_no").isNotNull()
    w = to_units(F.col("share_pct"), 2)
    r = to_units(F.col("rate_pct"), 2)
    net_units = div(-(to_units(F.col("_base"), 2) * w * r), 10 ** 8)
    vat_units = div(F.col("_net_u") * _vat_milli(F.col("vat_exempt"), v), 1000)
    out = (rows.withColumn("_base", base)
           .withColumn("_net_u", net_units)
           .withColumn("_vat_u", vat_units)
           .withColumn("status", F.when(applied, F.lit("APPLIED")).otherwise(F.lit("FAILED")))
           .withColumn("base", F.when(applied, F.col("_base")))
           .withColumn("net", F.when(applied, from_units(F.col("_net_u"), 2)))
           .withColumn("vat", F.when(applied, from_units(F.col("_vat_u"), 2)))
           .withColumn("gross", money(F.col("net") + F.col("vat"))))
    return out.select("run_id", "rule_id", "lead_account", "invoice_no", "status", "base", "net",
                      "vat", "gross", "code", "seq")


def run_discounts(runs: DataFrame, bills: DataFrame, charges: DataFrame, rules: DataFrame, rates: DataFrame, as_of,
                  invoices: DataFrame, rollup: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Account and lead-account discounts on the invoices that the runs take.

    Both work from the same totals, and what follows reads both several times, so
    each is written once: the charges are summed a single time."""
    rr = run_rules(runs, rules)
    totals = kept(_account_totals(runs, bills, charges, invoices, rollup))
    account = account_discounts(runs, bills, charges, rules, rates, as_of, totals, rr, invoices)
    lead = lead_account_discounts(runs, bills, charges, rules, rates, as_of, totals, rr, invoices)
    return kept(account), kept(lead)


def discount_slots(account: DataFrame, lead: DataFrame) -> DataFrame:
    """Fold each account's discounts for a run into at most three coded slots.

    Codes are ordered by the lowest rule sequence, then code; rows with the
    same code add into one slot.  Codes beyond the third are listed in
    ``not_applied`` and do not count in the totals.  The number of codes per
    account is bounded by the rule table, so the per-account list is small.
    """
    acc = account.select("run_id", "account_no", "code", "seq", "net", "vat", "gross")
    led = (lead.filter(F.col("status") == "APPLIED")
           .select("run_id", F.col("lead_account").alias("account_no"), "code", "seq", "net", "vat", "gross"))
    per_code = (acc.unionByName(led)
                .groupBy("run_id", "account_no", "code")
                .agg(F.min("seq").alias("seq"), money(F.sum("net")).alias("net"),
                     money(F.sum("vat")).alias("vat"), money(F.sum("gross")).alias("gross")))
    slots = (per_code.groupBy("run_id", "account_no")
             .agg(F.sort_array(F.collect_list(F.struct("seq", "code", "net", "vat", "gross"))).alias("s")))
    applied = F.slice("s", 1, 3)

    def total(field: str) -> F.Column:
        return money(F.aggregate(applied, F.lit(0).cast("decimal(18,2)"),
                                 lambda acc_, x: (acc_ + x[field]).cast("decimal(18,2)")))

    cols = ["run_id", "account_no"]
    out = slots
    for i in (1, 2, 3):
        out = (out.withColumn(f"code_{i}", F.try_element_at("s", F.lit(i))["code"])
               .withColumn(f"net_{i}", F.try_element_at("s", F.lit(i))["net"]))
        cols += [f"code_{i}", f"net_{i}"]
    out = (out.withColumn("net", total("net")).withColumn("vat", total("vat"))
           .withColumn("gross", total("gross"))
           .withColumn("not_applied", F.transform(F.slice("s", F.lit(4), F.size("s")), lambda x: x["code"])))
    return out.select(*cols, "net", "vat", "gross", "not_applied")


def account_balances(runs: DataFrame, bills: DataFrame, charges: DataFrame, slots: DataFrame,
                     lead: DataFrame, invoices: DataFrame | None = None, headers: DataFrame | None = None) -> DataFrame:
    """Net, VAT and gross balance of each run's invoices: the header amounts
    plus the discounts applied to them.

    An account's slot totals land on its lowest invoice number in the run;
    lead-account discounts also land on the lead's lowest invoice and, as far as
    their code has a slot, make up the invoice's ``group_discount``.
    """
    sel = invoices if invoices is not None else run_invoices(runs, bills)
    heads = ((headers if headers is not None else invoice_headers(bills))
             .select(*INVOICE_KEY, F.struct("net", "vat", "total").alias("h")))
    target = sel.groupBy("run_id", "account_no").agg(
        F.min(F.struct("invoice_no", "source_group_id")).alias("t"))
    disc = (slots.join(target, ["run_id", "account_no"], "inner")
            .select("run_id", F.col("t.source_group_id").alias("source_group_id"),
                    F.col("t.invoice_no").alias("invoice_no"),
                    F.col("net").alias("d_net"), F.col("vat").alias("d_vat"), F.col("gross").alias("d_gross")))
    left_over = slots.select("run_id", F.col("account_no").alias("lead_account"), F.explode("not_applied").alias("code"))
    grp = (lead.filter(F.col("status") == "APPLIED").join(left_over, ["run_id", "lead_account", "code"], "left_anti")
           .join(sel.select("run_id", "source_group_id", "invoice_no").distinct(), ["run_id", "invoice_no"])
           .groupBy("run_id", "source_group_id", "invoice_no")
           .agg(money(F.sum("net")).alias("group_discount")))
    zero = F.lit(0).cast("decimal(18,2)")
    out = (sel.join(heads, INVOICE_KEY, "inner")
           .join(disc, ["run_id", *INVOICE_KEY], "left")
           .join(grp, ["run_id", *INVOICE_KEY], "left"))
    return out.select(
        "run_id", *INVOICE_KEY, "account_no",
        F.col("h.net").alias("net"), F.col("h.vat").alias("vat"), F.col("h.total").alias("total"),
        money(F.coalesce("group_discount", zero)).alias("group_discount"),
        money(F.col("h.net") + F.coalesce("d_net", zero)).alias("net_balance"),
        money(F.coalesce(F.col("h.vat"), zero) + F.coalesce("d_vat", zero)).alias("vat_balance"),
        money(F.col("h.total") + F.coalesce("d_gross", zero)).alias("gross_balance"))
