-- uses: invoicefile
WITH s AS (
  SELECT file_path, block_line_no, sum(coalesce(amount, 0)) AS net, sum(coalesce(amount, 0) * 0.200) AS vat,
         sum(amount) FILTER (WHERE charge_code = 'PINS') AS one_off,
         sum(amount) FILTER (WHERE charge_code = 'PREN') AS recurring,
         sum(amount) FILTER (WHERE charge_code = 'PUSG') AS usage
  FROM if_ch GROUP BY ALL),
b AS (SELECT DISTINCT file_path, block_line_no, account_no, invoice_ref, block_start FROM if_blk)
SELECT b.file_path, b.block_line_no, b.invoice_ref, b.account_no, m.group_id, m.invoice_prefix,
  CAST(date_trunc('month', try_strptime(b.block_start, '%d%m%Y')) + INTERVAL 1 MONTH AS DATE) AS period,
  CAST(coalesce(s.net, 0) AS DECIMAL(18,2)) AS net, CAST(coalesce(s.vat, 0) AS DECIMAL(18,5)) AS vat,
  CAST(coalesce(s.net, 0) + coalesce(s.vat, 0) AS DECIMAL(18,5)) AS gross,
  CAST(coalesce(s.one_off, 0) AS DECIMAL(18,2)) AS one_off, CAST(coalesce(s.recurring, 0) AS DECIMAL(18,2)) AS recurring,
  CAST(coalesce(s.usage, 0) AS DECIMAL(18,2)) AS usage
FROM b JOIN if_am m USING (account_no) LEFT JOIN s USING (file_path, block_line_no)
