"""Jobs that use the sums of all charges several times write them once: the
result's own plan reads no charges again."""

import os
from datetime import datetime
from decimal import Decimal

import pytest
from billforge.operators import invoices


def made_up_charges(spark, rows):
    """Charges of a made-up circuit invoice from (id, kind, amount, day of extraction)."""
    return spark.createDataFrame(
        [(key, "G1", "I1", kind, None, Decimal(amount), None, None, datetime(2024, 1, day)) for key, kind, amount, day in rows],
        "charge_id long, source_group_id string, invoice_no string, charge_kind string, description string, amount decimal(18,2), "
        "prev_amount decimal(18,2), discount decimal(18,2), extracted_at timestamp")


def test_a_charge_that_does_not_count_may_be_the_latest_copy(spark):
    charges = made_up_charges(spark, [(1, "rental", "5", 1), (2, "install", "7", 1), (2, "call", "9", 2), (3, "call", "1", 1), (3, "sundry", "2", 2)])
    header = spark.createDataFrame([("G1", "I1", "CIRCUIT")], "source_group_id string, invoice_no string, product string")
    few, whole = (invoices.invoice_rollup(None, charges, header, circuits_only=only).first() for only in (True, False))
    assert few == whole and (few.rental, few.install, few.sundry, few.charge_count) == (5, 0, 2, 2)


def test_more_charges_are_sorted_in_more_tasks(spark, monkeypatch):
    charges = made_up_charges(spark, [(key, "rental", "1", 1) for key in range(60)])
    monkeypatch.setattr(invoices, "CHARGES_PER_TASK", 5)
    assert invoices.distinct_charges(charges).rdd.getNumPartitions() == 12
