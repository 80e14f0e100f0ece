"""Run, VAT, discount and credit jobs over the billing tables.

``AS_OF`` is the instant whose VAT rate the discount and rental jobs apply
when the caller does not pass one (the run time in production).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billforge.operators import credits, discounts, local_data, numbers, rentals, runs, summaries
from billforge.operators.invoices import classified_charge_rows
from billforge.session import kept
from billforge.sources.tables import Tables

AS_OF = "2025-01-31 00:00:00"


def select_period_bills(spark: SparkSession, base: str) -> DataFrame:
    """The invoices each active run takes for its period."""
    t = Tables(spark, base)
    return runs.select_period_bills(t.billing_runs, t.bills)


def missing_voice_bills(spark: SparkSession, base: str) -> DataFrame:
    """Exception E1 for active voice runs that find no bills."""
    t = Tables(spark, base)
    return runs.missing_voice_bills(t.billing_runs, t.bills)


def new_invoices(spark: SparkSession, base: str) -> DataFrame:
    """Invoices an incremental run has not already taken in an earlier period."""
    t = Tables(spark, base)
    return runs.new_invoices(t.billing_runs, t.bills)


def effective_discounts(spark: SparkSession, base: str) -> DataFrame:
    """Discount rules in force on the first day of each run's period."""
    t = Tables(spark, base)
    return runs.effective_discounts(t.billing_runs, t.discount_rules)


def vat_rate_as_of(spark: SparkSession, base: str) -> DataFrame:
    """The VAT rate in force when each bill was extracted."""
    t = Tables(spark, base)
    return runs.vat_rate_as_of(t.bills, t.vat_rates)


def eligible_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Accounts each run's rules may discount."""
    t = Tables(spark, base)
    return discounts.eligible_accounts(t.billing_runs, t.bills, t.discount_rules).select(
        "run_id", "rule_id", "account_no")


def account_discounts(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Each eligible account's discount per run and rule."""
    t = Tables(spark, base)
    return discounts.account_discounts(
        t.billing_runs, t.bills, t.source_charges, t.discount_rules, t.vat_rates, as_of).drop("seq")


def lead_account_discounts(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Group-wide discounts that rules with a lead account give that lead."""
    t = Tables(spark, base)
    return discounts.lead_account_discounts(
        t.billing_runs, t.bills, t.source_charges, t.discount_rules, t.vat_rates, as_of).drop("code", "seq")


def _discount_parts(t: Tables, as_of: str):
    """The invoices of all runs with their account and lead-account discounts."""
    taken = kept(discounts.run_invoices(t.billing_runs, t.bills))
    return taken, *discounts.run_discounts(t.billing_runs, t.bills, t.source_charges, t.discount_rules, t.vat_rates, as_of, taken)


def discount_slots(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Each account's discounts folded into three coded slots."""
    t = Tables(spark, base)
    _, acc, lead = _discount_parts(t, as_of)
    return discounts.discount_slots(acc, lead)


def account_balances(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Invoice balances after applied discounts, with the group discount."""
    t = Tables(spark, base)
    taken, acc, lead = _discount_parts(t, as_of)
    slots = kept(discounts.discount_slots(acc, lead))
    return discounts.account_balances(t.billing_runs, t.bills, t.source_charges, slots, lead, taken)


def rental_vat(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """VAT and gross of every rental charge, in thousandths."""
    t = Tables(spark, base)
    v = runs.vat_milli_at(t.vat_rates, as_of)
    return rentals.rental_vat(t.bills, t.source_charges, t.billing_runs, v)


def post_credit_notes(spark: SparkSession, base: str) -> DataFrame:
    """Credit notes as adjustment rows, repeats of a docket marked duplicate."""
    t = Tables(spark, base)
    return credits.post_credit_notes(t.bills)


def match_credit_notes(spark: SparkSession, base: str) -> DataFrame:
    """Credit notes matched against adjustments already held (E2 on equal gross)."""
    t = Tables(spark, base)
    return credits.match_credit_notes(t.bills)


def allocate_volume_discount(spark: SparkSession, base: str) -> DataFrame:
    """Each voice invoice's volume discount spread over its billing numbers."""
    t = Tables(spark, base)
    return numbers.allocate_volume_discount(t.billing_numbers, t.bills, t.source_charges).select(
        "number_id", "invoice_no", "number", "charge", "share", "total")


def voice_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Billing report per billing number."""
    t = Tables(spark, base)
    return numbers.voice_numbers(
        numbers.allocate_volume_discount(t.billing_numbers, t.bills, t.source_charges))


def group_period_billing(spark: SparkSession, base: str) -> DataFrame:
    """Monthly billed totals per group and product."""
    t = Tables(spark, base)
    return summaries.group_period_billing(t.bills)


def approx_distinct_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct billing numbers per group."""
    t = Tables(spark, base)
    return summaries.approx_distinct_numbers(t.billing_numbers, t.bills)


def charge_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate charge amount percentiles per charge kind."""
    t = Tables(spark, base)
    return summaries.charge_amount_quantiles(t.source_charges)


def classified_rows(t: Tables):
    return classified_charge_rows(t.bills, t.source_charges)


def pivot_local_data(spark: SparkSession, base: str) -> DataFrame:
    """Customer labels pivoted into numbered local-data columns."""
    t = Tables(spark, base)
    return local_data.pivot_local_data(t.billing_runs, t.local_data_items)


def voice_adjustments(spark: SparkSession, base: str) -> DataFrame:
    """Posted voice notes, credits and adjustments apart."""
    return credits.voice_adjustments(Tables(spark, base).bills)


def circuit_adjustments(spark: SparkSession, base: str) -> DataFrame:
    """Posted circuit credit notes."""
    return credits.circuit_adjustments(Tables(spark, base).bills)


def account_bill_movement(spark: SparkSession, base: str) -> DataFrame:
    """Each account's monthly billed net against its previous billed month."""
    return summaries.account_bill_movement(Tables(spark, base).bills)
