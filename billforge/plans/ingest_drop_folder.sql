-- uses: invoicefile, supplier, rentalfile
WITH files AS (
  SELECT file_path, min(arrived_at) AS arrived_at,
         CASE WHEN split_part(file_path, '/', 1) = 'inbound'
                   AND split_part(file_path, '/', 2) IN ('invoice', 'supplier', 'rental', 'transfer')
              THEN split_part(file_path, '/', 2) ELSE 'other' END AS kind
  FROM landed_lines GROUP BY 1),
inv_ok AS (SELECT file_path FROM if_e GROUP BY 1 HAVING count(err) = 0),
arr AS (SELECT file_path, min(arrived_at) AS arrived_at FROM sup_l GROUP BY 1),
fa AS (SELECT a.*, arr.arrived_at FROM sup_accept a JOIN arr USING (file_path) WHERE a.accepted),
c AS (SELECT *, row_number() OVER (PARTITION BY service_ref, seq ORDER BY arrived_at, file_path) = 1 AS cand FROM fa),
sup_ok AS (
  SELECT file_path FROM (
    SELECT file_path, seq = row_number() OVER (PARTITION BY service_ref ORDER BY seq) AS ok FROM c WHERE cand AND seq >= 1)
  WHERE ok),
cl AS (
  SELECT rl.file_path, CASE WHEN length(trim(cells[1])) = 7 THEN '0' || trim(cells[1]) ELSE trim(cells[1]) END AS acct
  FROM rl WHERE line_no >= 3),
mm AS (
  SELECT cl.file_path, max(CASE WHEN coalesce(starts_with(cl.acct, ia.invoice_account), false) THEN 0 ELSE 1 END) AS mismatch
  FROM cl JOIN rf USING (file_path) LEFT JOIN ia USING (invoice_no) GROUP BY 1),
rent_ok AS (
  SELECT rf.file_path FROM rf LEFT JOIN ia USING (invoice_no) LEFT JOIN mm USING (file_path)
  WHERE rf.has_inv AND ia.invoice_account IS NOT NULL AND coalesce(mm.mismatch, 0) = 0),
tr AS (SELECT *, regexp_extract(file_path, '[^/]*$') AS nm FROM files WHERE kind = 'transfer'),
tr_ok AS (SELECT file_path FROM (SELECT *, min(arrived_at) OVER (PARTITION BY nm) AS first_at FROM tr) WHERE arrived_at = first_at),
ok AS (SELECT file_path FROM inv_ok UNION SELECT file_path FROM sup_ok UNION SELECT file_path FROM rent_ok
       UNION SELECT file_path FROM tr_ok)
SELECT f.file_path, f.kind, f.arrived_at,
       CASE WHEN f.kind <> 'other' AND f.file_path IN (SELECT file_path FROM ok) THEN 'processed' ELSE 'rejected' END AS outcome
FROM files f
