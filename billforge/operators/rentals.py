"""Rental charges: VAT in thousandths, and rental update files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billforge.functions.money import div, from_units, to_units
from billforge.functions.text import code
from billforge.operators.invoices import CIRCUIT, classified_charge_rows


def exempt_groups(runs: DataFrame) -> DataFrame:
    """Source groups with any VAT-exempt run."""
    return (runs.groupBy(code("source_group_id").alias("_group"))
            .agg(F.max(F.coalesce(F.col("vat_exempt"), F.lit(False)).cast("int")).alias("_ex"))
            .select("_group", (F.col("_ex") == 1).alias("vat_exempt")))


def with_rental_vat(rows: DataFrame, runs: DataFrame, vat_milli) -> DataFrame:
    """Classified rental charges with ``rental_net``, ``rental_vat`` and
    ``rental_total``, the last two in thousandths.

    Circuits: ``net × v div 100``.  Voice: the source's own VAT × 10.
    Exempt groups: 0.  Total = net × 10 + VAT.
    """
    ex = exempt_groups(runs)
    rows = rows.filter(F.col("kind") == "rental").join(ex, code("source_group_id") == ex["_group"], "left")
    net_u = to_units(F.coalesce(F.col("amount"), F.lit(0)), 2)
    vat_u = (F.when(F.coalesce(F.col("vat_exempt"), F.lit(False)), F.lit(0))
             .when(F.col("product") == CIRCUIT, div(net_u * vat_milli, 100))
             .otherwise(to_units(F.coalesce(F.col("vat"), F.lit(0)), 2) * 10))
    return rows.withColumns({"rental_net": from_units(net_u, 2), "rental_vat": from_units(vat_u, 3),
                             "rental_total": from_units(net_u * 10 + vat_u, 3)}).drop("_group", "vat_exempt")


def rental_vat(bills: DataFrame, charges: DataFrame, runs: DataFrame, vat_milli,
               classified: DataFrame | None = None) -> DataFrame:
    """VAT and gross of every rental charge, in thousandths."""
    rows = classified if classified is not None else classified_charge_rows(bills, charges)
    return with_rental_vat(rows, runs, vat_milli).select(
        "charge_id", "invoice_no", "product", F.col("rental_net").alias("net"),
        F.col("rental_vat").alias("vat"), F.col("rental_total").alias("total"))
