-- uses: runs
WITH x AS (SELECT 1)
SELECT run_id, bill_id, invoice_no, account_no FROM period_bills
