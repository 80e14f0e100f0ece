rl AS (
  SELECT file_path, line_no, line, string_split(line, chr(9)) AS cells FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path, line_no ORDER BY line_id) AS rn
    FROM landed_lines WHERE starts_with(file_path, 'inbound/rental/')) WHERE rn = 1
),
rf AS (
  SELECT file_path,
         max(CASE WHEN line_no = 1 THEN string_split_regex(trim(cells[1]), '[ :]+')[-1] END) AS invoice_no,
         coalesce(max(CASE WHEN line_no = 1 THEN CAST(starts_with(lower(line), 'inv') AS INT) END) = 1, false) AS has_inv,
         count(*) FILTER (WHERE line_no >= 3) AS charge_lines
  FROM rl GROUP BY 1
),
ia AS (
  SELECT invoice_no, acct AS invoice_account FROM (
    SELECT invoice_no, trim(account_no) AS acct,
           row_number() OVER (PARTITION BY invoice_no ORDER BY extracted_at DESC, bill_id DESC) AS rn
    FROM bills WHERE upper(trim(doc_kind)) = 'INV') WHERE rn = 1
)
