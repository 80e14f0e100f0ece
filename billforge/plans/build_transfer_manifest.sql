WITH d AS (
  SELECT *, row_number() OVER (ORDER BY file_name, request_id) AS idx
  FROM report_requests WHERE status = 'Completed' AND NOT trial),
p AS (SELECT *, lag(invoice_no) OVER (ORDER BY idx) AS prev_inv, row_number() OVER (ORDER BY idx) = 1 AS first_row FROM d),
l AS (
  SELECT idx, 0 AS k, 'Control|' || coalesce(customer, '') || '|' || coalesce(invoice_no, '') || '|' || coalesce(account_no, '')
    || '|' || coalesce(account_name, '') || '|' || coalesce(source, '') || '|' || coalesce(currency, '')
    || '|' || coalesce(strftime(tax_point, '%d %b %Y'), '') || '|' || coalesce(strftime(period_from, '%d %b %Y'), '')
    || '|' || coalesce(strftime(period_to, '%d %b %Y'), '') || '|' || coalesce(CAST(total AS VARCHAR), '') AS line
  FROM p WHERE first_row OR prev_inv IS DISTINCT FROM invoice_no
  UNION ALL
  SELECT idx, 1, 'Report|' || coalesce(file_name, '') || '|' || coalesce(display_name, '') FROM p)
SELECT CAST(row_number() OVER (ORDER BY idx, k) AS BIGINT) AS line_no, line FROM l
