"""Reports over small tables, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

from billforge.operators import credits, requests, summaries, supplier, transfer

BILL = ("bill_id long, doc_kind string, source_system string, source_group_id string, bill_ref string, invoice_no string, "
        "account_no string, bill_date date, net decimal(18,2), vat decimal(18,2), total decimal(18,2), extracted_at timestamp")


def bill(key, kind, number, day, net, source="VSRC", account=" 10 ", seen=1):
    net = Decimal(net)
    return key, kind, source, "G", "0124", number, account, dt.date.fromisoformat(day), net, None, net, dt.datetime(2024, 5, seen)


def test_adjustments_keep_signs_and_leave_out_repeated_dockets(spark):
    bills = spark.createDataFrame([
        bill(1, "CRN", "N1", "2024-01-02", "-5.00"), bill(1, "CRN", "N1", "2024-01-02", "-6.00", seen=2),
        bill(2, "CRN", " N1", "2024-01-03", "-7.00"), bill(3, "CRN", "N2", "2024-01-03", "4.00"),
        bill(4, "CRN", "N1", "2024-01-04", "-8.00", "CSRC"), bill(5, "INV", "I1", "2024-01-04", "9.00")], BILL)
    voice = credits.voice_adjustments(bills).orderBy("bill_id").collect()
    assert [(r.bill_id, r.Source_Account_No, r.Credit_Amount, r.Adj_Amount) for r in voice] == [
        (1, "10", Decimal("-6.00"), 0), (3, "10", 0, Decimal("4.00"))]
    assert [(r.bill_id, r.Net_Amount) for r in credits.circuit_adjustments(bills).collect()] == [(4, Decimal("-8.00"))]


def test_movement_since_the_previous_billed_month(spark):
    bills = spark.createDataFrame([
        bill(1, "INV", "A", "2024-01-02", "-3.00"), bill(2, "INV", "B", "2024-04-02", "1.00"),
        bill(3, "INV", "C", "2024-04-09", "-1.00", account="10"), bill(4, "INV", "D", "2024-05-09", "8.00"),
        bill(5, "CRN", "E", "2024-05-09", "8.00")], BILL)
    rows = summaries.account_bill_movement(bills).orderBy("month").collect()
    assert [(r.month.month, r.invoices, r.net, r.change, r.change_pct) for r in rows] == [
        (1, 1, Decimal("-3.00"), None, None), (4, 2, 0, Decimal("3.00"), Decimal("100.00")), (5, 1, Decimal("8.00"), Decimal("8.00"), None)]


def test_report_files_are_looked_for_in_their_own_area(spark):
    wanted = spark.createDataFrame([(True, "a", "Completed "), (False, "b", "completed"), (False, "c", "Requested"), (True, "d", "Failed")],
                                   "trial boolean, file_name string, status string")
    files = spark.createDataFrame([(" Trial", "a", 5), ("trial", "b", 1), ("trial", "d", None), ("trial", "d", 2)],
                                  "area string, file_name string, size_bytes long")
    found = {(r.area, r.file_name): (r.outcome, r.size_bytes) for r in requests.audit_report_files(wanted, files).collect()}
    assert found == {("trial", "a"): ("ok", 5), ("closed", "b"): ("missing", 0), ("trial", "b"): ("unrequested", 1),
                     ("closed", "c"): ("pending", 0), ("trial", "d"): ("repeated", 2)}


def test_register_takes_the_newest_control_line(spark):
    accounts = spark.createDataFrame([(1, "A ", "Old", "gbp"), (2, "B", "First", "EUR"), (3, "B", "Second", "EUR"), (4, "D", "Same", "USD")],
                                     "account_id long, account_no string, account_name string, currency string")
    control = lambda account, name, currency: f"Control|c|i|{account}|{name}|s|{currency}|t|f|u|1"
    lines = [(1, "A", "New", ""), (2, "A", "Older", "EUR"), (1, "B", "Other", "EUR"), (1, " C", "Fresh", "eur"), (1, " ", "None", "EUR")]
    landed = spark.createDataFrame(
        [(i, "inbound/transfer/m.txt", i, control(*rest), dt.datetime(2024, 1, 3 - age)) for i, (age, *rest) in enumerate(lines)],
        "line_id long, file_path string, line_no long, line string, arrived_at timestamp")
    assert sorted(map(tuple, transfer.update_account_register(accounts, landed).collect())) == [
        ("A", "New", "GBP", "updated"), ("B", "First", "EUR", "conflict"), ("C", "Fresh", "EUR", "created"), ("D", "Same", "USD", "unchanged")]


def test_supplier_charges_are_rejected_by_their_first_miss(spark):
    table = lambda rows, columns: spark.createDataFrame(rows, columns)
    lookups = table([(1, "service_ref", " r1", 7, None), (2, "service_ref", "R1", 8, None), (3, "product_code", "rental", 7, "PC1"),
                     (4, "site", "s1", None, "10"), (5, "site", "S2", None, "99")],
                    "lookup_id long, kind string, code string, customer_id long, target string")
    charges = table([("R1", "RENTAL", "S1"), ("R1", "USAGE", "S1"), ("R1", "RENTAL", "S3"), ("R1", "RENTAL", "S2"), ("R9", "RENTAL", "S1")],
                    "service_ref string, charge_type string, site string")
    rows = supplier.enrich_supplier_charges(
        charges, supplier.lookup(lookups, "service_ref", "service_ref", "customer_id customer"),
        supplier.lookup(lookups, "product_code", "charge_type", "customer_id customer", "target product_code"),
        supplier.lookup(lookups, "site", "site", "target account_no"), table([("10",)], "account_no string")).collect()
    assert {(r.service_ref, r.charge_type, r.site): r.reason for r in rows} == {
        ("R1", "RENTAL", "S1"): None, ("R1", "USAGE", "S1"): supplier.NO_PRODUCT_CODE, ("R1", "RENTAL", "S3"): supplier.UNKNOWN_SITE,
        ("R1", "RENTAL", "S2"): supplier.UNKNOWN_ACCOUNT, ("R9", "RENTAL", "S1"): supplier.UNKNOWN_REF}


def test_a_request_needs_its_file_in_its_own_area(spark):
    wanted = spark.createDataFrame([(1, "a.pdf", False, "In Progress"), (2, "b.zip", False, "In Progress"), (3, "b.zip", True, "In Progress")],
                                   "request_id long, file_name string, trial boolean, status string")
    files = spark.createDataFrame([("closed", "a.pdf"), ("closed", "a.pdf"), ("Trial ", "b.zip")], "area string, file_name string")
    rows = requests.complete_report_requests(wanted, files).orderBy("request_id").collect()
    assert [(r.request_id, r.status, r.reason, r.transfer) for r in rows] == [
        (1, "Completed", None, True), (2, "Failed", "ZIP not produced", False), (3, "Completed", None, False)]
