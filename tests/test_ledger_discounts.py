"""An account's discount counts, and lands on, what the run itself takes."""

from decimal import Decimal

from billforge.operators import ledger


def test_discount_of_a_run_whose_lowest_invoice_was_taken_earlier(spark):
    rows = lambda values, columns: spark.sql(f"SELECT * FROM VALUES {values} AS t({columns})")
    runs = rows("""(1, 7, 'CIRCUIT', DATE'2024-01-01', DATE'2024-01-01', DATE'2024-02-10', 1, 'FULL', 'G', false, true),
                   (2, 7, 'CIRCUIT', DATE'2024-02-01', DATE'2024-02-01', DATE'2024-02-29', 1, 'INCR', 'G', false, true)""",
                "run_id, group_id, product, period, period_start, period_end, period_months, extract_type, source_group_id, vat_exempt, active")
    bills = rows("""(1L, 'INV', 'CSRC', 'G', string(null), 'C1', '10', '1', DATE'2024-02-05', 100.00, 20.00, 120.00, TIMESTAMP'2024-03-01'),
                    (2L, 'INV', 'CSRC', 'G', string(null), 'C2', '10', '1', DATE'2024-02-20', 50.00, 10.00, 60.00, TIMESTAMP'2024-03-01')""",
                 "bill_id, doc_kind, source_system, source_group_id, bill_ref, invoice_no, account_no, check_digit, bill_date, net, vat, total, extracted_at")
    charges = rows("""(1L, 'G', 'C1', 'rental', '', 100.00, 0.00, 0.00, TIMESTAMP'2024-03-01'),
                      (2L, 'G', 'C2', 'rental', '', 50.00, 0.00, 0.00, TIMESTAMP'2024-03-01')""",
                   "charge_id, source_group_id, invoice_no, charge_kind, description, amount, prev_amount, discount, extracted_at")
    rules = rows("(1, 7, 'CIRCUIT', 'D', 100.00, 10.00, string(null), false, array(''), 'rental', 1, DATE'2020-01-01', date(null))",
                 "rule_id, group_id, product, code, share_pct, rate_pct, lead_account, has_exclusions, excluded_accounts, category, seq, valid_from, valid_to")
    rates = rows("(1, 0.200, TIMESTAMP'2020-01-01', timestamp(null))", "rate_id, rate, valid_from, valid_to")
    loaded = ledger.ledger_invoices(runs, bills, charges, rules, rates, "2024-03-01 00:00:00")
    found = {(row.run_id, row.invoice_no): (row.net_balance, row.vat_balance, row.gross_balance) for row in loaded.collect()}
    # 10 % of 100.00 in run 1; 10 % of 50.00, not of 150.00, in run 2.
    assert found == {(1, "C1"): (Decimal("90.00"), Decimal("18.00"), Decimal("108.00")),
                     (2, "C2"): (Decimal("45.00"), Decimal("9.00"), Decimal("54.00"))}
