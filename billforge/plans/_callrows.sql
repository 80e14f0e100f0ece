cr_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY workbook, row_no ORDER BY cell_row_id) AS rn FROM call_sheets) WHERE rn = 1
),
cr_ok AS (
  SELECT workbook FROM call_sheets GROUP BY 1 HAVING NOT (max(sheet_count) > 1 OR max(sheet_name) <> 'Calls')
),
cr_h AS (
  SELECT workbook, min(row_no) FILTER (WHERE trim(cells[1]) = 'User Name') AS hd
  FROM cr_rows WHERE workbook IN (SELECT workbook FROM cr_ok) GROUP BY 1
),
calls AS (
  SELECT r.workbook, r.row_no, r.cells[1] AS "user", r.cells[3] AS number, trim(r.cells[8]) AS called,
    CAST(try_strptime(trim(r.cells[4]), '%d/%m/%Y') AS DATE) AS call_date, r.cells[5] AS call_time,
    TRY_CAST(trim(r.cells[11]) AS DECIMAL(18,4)) AS minutes, TRY_CAST(trim(r.cells[12]) AS DECIMAL(18,4)) AS amount,
    trim(r.cells[12]) AS amount_text
  FROM cr_rows r JOIN cr_h h USING (workbook)
  WHERE r.row_no > h.hd AND length(trim(r.cells[1])) > 0 AND NOT ends_with(trim(r.cells[1]), 'Total')
)
