-- uses: vat, invoices, runs, discounts
WITH u AS (
  SELECT run_id, account_no, code, seq, net, vat, CAST(net + vat AS DECIMAL(18,2)) AS gross FROM acct_disc
  UNION ALL
  SELECT run_id, lead_account, code, seq, net, vat, CAST(net + vat AS DECIMAL(18,2)) FROM lead_disc WHERE status = 'APPLIED'
),
pc AS (SELECT run_id, account_no, code, min(seq) AS seq, sum(net) AS net, sum(vat) AS vat, sum(gross) AS gross
       FROM u GROUP BY ALL),
rk AS (SELECT *, row_number() OVER (PARTITION BY run_id, account_no ORDER BY seq, code) AS slot FROM pc)
SELECT run_id, account_no,
  max(code) FILTER (WHERE slot = 1) AS code_1, CAST(max(net) FILTER (WHERE slot = 1) AS DECIMAL(18,2)) AS net_1,
  max(code) FILTER (WHERE slot = 2) AS code_2, CAST(max(net) FILTER (WHERE slot = 2) AS DECIMAL(18,2)) AS net_2,
  max(code) FILTER (WHERE slot = 3) AS code_3, CAST(max(net) FILTER (WHERE slot = 3) AS DECIMAL(18,2)) AS net_3,
  CAST(coalesce(sum(net) FILTER (WHERE slot <= 3), 0) AS DECIMAL(18,2)) AS net,
  CAST(coalesce(sum(vat) FILTER (WHERE slot <= 3), 0) AS DECIMAL(18,2)) AS vat,
  CAST(coalesce(sum(gross) FILTER (WHERE slot <= 3), 0) AS DECIMAL(18,2)) AS gross,
  coalesce(list(code ORDER BY slot) FILTER (WHERE slot > 3), []::VARCHAR[]) AS not_applied
FROM rk GROUP BY ALL
