"""Delivery, VAT and rental checks on rows whose result was worked out by hand."""

import datetime as dt
from decimal import Decimal

from billforge.operators import assurance

BILLS = ("bill_id long, doc_kind string, source_system string, source_group_id string, bill_ref string, invoice_no string, "
         "account_no string, bill_date date, net decimal(18,2), vat decimal(18,2), total decimal(18,2), extracted_at timestamp")
CHARGES = ("charge_id long, source_group_id string, invoice_no string, charge_kind string, description string, "
           "amount decimal(18,2), prev_amount decimal(18,2), discount decimal(18,2), extracted_at timestamp, "
           "circuit_ref string, start_date date, stop_date date")
NOW = dt.datetime(2024, 6, 1)


def bill(number, net, vat, day, group="G1", kind="INV"):
    return (number, kind, "CSRC", group, None, f"I{number}", "10000001", day, Decimal(net), vat and Decimal(vat), None, NOW)


def test_vat_due_is_rounded_per_document(spark):
    day = dt.date(2024, 5, 31)
    bills = spark.createDataFrame([
        bill(1, "10.10", "2.02", day), bill(2, "-10.10", "-2.17", day, kind="CRN"), bill(3, "5.00", None, day, "G2"),
        bill(4, "1.00", "0.20", dt.date(2024, 3, 31))], BILLS)
    rates = spark.createDataFrame([
        (1, Decimal("0.200"), dt.datetime(2021, 1, 1), dt.datetime(2024, 4, 1)),
        (2, Decimal("0.215"), dt.datetime(2024, 4, 1), None)], "rate_id long, rate decimal(6,3), valid_from timestamp, valid_to timestamp")
    runs = spark.createDataFrame([("G1", False), (" g2", True)], "source_group_id string, vat_exempt boolean")
    rows = {(r.month.month, str(r.rate)): r for r in assurance.vat_return(bills, rates, runs).collect()}
    assert set(rows) == {(5, "0.215"), (5, "0.000"), (3, "0.200")}
    may = rows[5, "0.215"]
    assert (may.documents, may.net, may.vat, may.vat_due, may.difference, may.wrong) == (2, 0, Decimal("-0.15"), 0, Decimal("-0.15"), 1)
    assert rows[5, "0.000"].wrong == 0 and rows[3, "0.200"].vat_due == Decimal("0.20")


def test_rental_days_are_counted_once_twice_and_never(spark):
    def rental(number, start, stop, amount="9.00", circuit=" cct1"):
        return (number, "G1", "I1", "rental", None, Decimal(amount), None, None, NOW, circuit, dt.date(2024, 1, start), dt.date(2024, 1, stop))
    bills = spark.createDataFrame([bill(1, "10.00", "2.00", dt.date(2024, 1, 1))], BILLS)
    charges = spark.createDataFrame([
        rental(1, 1, 10), rental(2, 11, 12), rental(3, 12, 14, circuit="CCT1 "), rental(4, 20, 20),
        rental(5, 15, 19, "-9.00"), rental(6, 19, 15), rental(7, 1, 31, circuit=" ")], CHARGES)
    (row,) = assurance.circuit_rental_gaps(bills, charges).collect()
    assert tuple(row) == ("CCT1", 4, Decimal("36.00"), dt.date(2024, 1, 1), dt.date(2024, 1, 20), 15, 1, 5)
