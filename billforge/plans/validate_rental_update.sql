-- uses: rentalfile
WITH cl AS (
  SELECT rl.file_path, CASE WHEN length(trim(cells[1])) = 7 THEN '0' || trim(cells[1]) ELSE trim(cells[1]) END AS acct
  FROM rl WHERE line_no >= 3),
mm AS (
  SELECT cl.file_path, max(CASE WHEN coalesce(starts_with(cl.acct, ia.invoice_account), false) THEN 0 ELSE 1 END) AS mismatch
  FROM cl JOIN rf USING (file_path) LEFT JOIN ia USING (invoice_no) GROUP BY 1),
r AS (
  SELECT rf.*, CASE WHEN NOT rf.has_inv THEN 'no invoice line' WHEN ia.invoice_account IS NULL THEN 'unknown invoice'
                    WHEN coalesce(mm.mismatch, 0) = 1 THEN 'account mismatch' END AS reason
  FROM rf LEFT JOIN ia USING (invoice_no) LEFT JOIN mm USING (file_path))
SELECT file_path, invoice_no, CASE WHEN reason IS NULL THEN 'CLEAN' ELSE 'BLOCKED' END AS status, reason,
       CAST(charge_lines AS BIGINT) AS charge_lines
FROM r
