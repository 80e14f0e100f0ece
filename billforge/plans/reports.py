"""Billing report jobs: line reports over classified charges and per-invoice
usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billforge.operators import labelled, local_data, numbers, rentals, reports, runs
from billforge.operators.invoices import classified_charge_rows, invoice_rollup
from billforge.plans.billing import AS_OF
from billforge.sources.tables import Tables


def line_report(spark: SparkSession, base: str, name: str, as_of: str = AS_OF) -> DataFrame:
    """Run one line report of ``reports.LINE_REPORTS`` over the tables."""
    t = Tables(spark, base)
    rows = classified_charge_rows(t.bills, t.source_charges)
    if name == "circuit_rentals":
        v = runs.vat_milli_at(t.vat_rates, as_of)
        # A charge without an id has no VAT here.
        known = lambda name: F.when(F.col("charge_id").isNotNull(), F.col(name))
        rows = rentals.with_rental_vat(rows.filter(F.col("type_code") == "PREN"), t.billing_runs, v).withColumns(
            {name: known(name) for name in ("rental_vat", "rental_total")})
    return reports.line_report(rows, reports.LINE_REPORTS[name])


def voice_rentals(spark, base): return line_report(spark, base, "voice_rentals")
def voice_call_charges(spark, base): return line_report(spark, base, "voice_call_charges")
def voice_easy_usage(spark, base): return line_report(spark, base, "voice_easy_usage")
def voice_installs(spark, base): return line_report(spark, base, "voice_installs")
def voice_callink(spark, base): return line_report(spark, base, "voice_callink")
def voice_vpn(spark, base): return line_report(spark, base, "voice_vpn")
def voice_sundry(spark, base): return line_report(spark, base, "voice_sundry")
def voice_authcodes(spark, base): return line_report(spark, base, "voice_authcodes")
def voice_specials(spark, base): return line_report(spark, base, "voice_specials")
def voice_source_discounts(spark, base): return line_report(spark, base, "voice_source_discounts")
def voice_easy_quarterly(spark, base): return line_report(spark, base, "voice_easy_quarterly")
def circuit_installs(spark, base): return line_report(spark, base, "circuit_installs")
def circuit_sundry(spark, base): return line_report(spark, base, "circuit_sundry")
def circuit_rentals(spark, base): return line_report(spark, base, "circuit_rentals")


def voice_usage(spark: SparkSession, base: str) -> DataFrame:
    """Per voice invoice, the five usage buckets and their total."""
    t = Tables(spark, base)
    return reports.voice_usage(invoice_rollup(t.bills, t.source_charges, keep_header=True))


def _voice_labels(t: Tables) -> DataFrame:
    return labelled.voice_labels(local_data.pivot_local_data(t.billing_runs, t.local_data_items), t.billing_runs)


def _labelled_numbers(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    charged = numbers.voice_numbers(numbers.allocate_volume_discount(t.billing_numbers, t.bills, t.source_charges))
    return labelled.labelled_numbers(charged, t.bills, _voice_labels(t))


def voice_numbers_local(spark: SparkSession, base: str) -> DataFrame:
    """Charges of billing numbers with local data, with subtotals by label."""
    return labelled.voice_numbers_local(_labelled_numbers(spark, base))


def voice_usage_local(spark: SparkSession, base: str) -> DataFrame:
    """Usage of voice invoices with local data, with subtotals by label."""
    return labelled.voice_usage_local(voice_usage(spark, base), _voice_labels(Tables(spark, base)))


def number_download(spark: SparkSession, base: str) -> DataFrame:
    """Every billing number with its charges and local data."""
    return labelled.number_download(_labelled_numbers(spark, base))
