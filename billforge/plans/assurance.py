"""Jobs that check what was billed and delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billforge.operators import assurance
from billforge.sources.tables import Tables


def invoice_delivery_status(spark: SparkSession, base: str) -> DataFrame:
    """How far each invoice got: billed, requested, rendered or stored."""
    t = Tables(spark, base)
    return assurance.invoice_delivery_status(t.bills, t.report_requests, t.report_files, t.attachments)


def vat_return(spark: SparkSession, base: str) -> DataFrame:
    """VAT charged and due by month and rate."""
    t = Tables(spark, base)
    return assurance.vat_return(t.bills, t.vat_rates, t.billing_runs)


def circuit_rental_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Days that a circuit's rentals bill twice or not at all."""
    t = Tables(spark, base)
    return assurance.circuit_rental_gaps(t.bills, t.source_charges)
