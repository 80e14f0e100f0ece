-- uses: invoices, rentalfile
WITH tot AS (
  SELECT file_path, sum(coalesce(TRY_CAST(trim(cells[12]) AS DECIMAL(18,2)), 0)) AS t FROM rl WHERE line_no >= 3 GROUP BY 1),
rent AS (SELECT invoice_no, sum(rental) AS r FROM rollup GROUP BY 1),
j AS (
  SELECT rf.file_path, rf.invoice_no, CAST(coalesce(tot.t, 0) AS DECIMAL(18,2)) AS lines_total,
         CAST(coalesce(rent.r, 0) AS DECIMAL(18,2)) AS invoice_rental
  FROM rf LEFT JOIN tot USING (file_path) LEFT JOIN rent USING (invoice_no)
  WHERE rf.invoice_no IN (SELECT invoice_no FROM bills WHERE upper(trim(doc_kind)) = 'INV'))
SELECT file_path, invoice_no, lines_total, invoice_rental, CAST(lines_total - invoice_rental AS DECIMAL(18,2)) AS difference,
       abs(lines_total - invoice_rental) >= 0.01 AS warning
FROM j
