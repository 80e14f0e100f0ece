-- uses: vat, invoices, runs, discounts
WITH x AS (SELECT 1)
SELECT run_id, rule_id, account_no, code, base, net, vat, CAST(net + vat AS DECIMAL(18,2)) AS gross FROM acct_disc
