WITH tl AS (
  SELECT file_path, line_no, string_split(line, '|') AS f FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path, line_no ORDER BY line_id) AS rn
    FROM landed_lines WHERE starts_with(file_path, 'inbound/transfer/')) WHERE rn = 1),
m AS (SELECT *, f[1] = 'Control' AND len(f) = 11 AS c, f[1] = 'Report' AND len(f) = 3 AS r FROM tl),
m2 AS (SELECT *, last_value(CASE WHEN c THEN f END IGNORE NULLS) OVER (PARTITION BY file_path ORDER BY line_no
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ctl FROM m)
SELECT file_path, line_no, ctl[2] AS customer, ctl[3] AS invoice_no, ctl[4] AS account_no, ctl[5] AS account_name,
  ctl[6] AS source, ctl[7] AS currency, CAST(try_strptime(ctl[8], '%d %b %Y') AS DATE) AS tax_point,
  CAST(try_strptime(ctl[9], '%d %b %Y') AS DATE) AS period_from, CAST(try_strptime(ctl[10], '%d %b %Y') AS DATE) AS period_to,
  TRY_CAST(ctl[11] AS DECIMAL(18,2)) AS total, f[2] AS file_name, f[3] AS display_name
FROM m2 WHERE r AND ctl IS NOT NULL
