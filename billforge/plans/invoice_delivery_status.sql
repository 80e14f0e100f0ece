-- uses: invoices
WITH counted AS (
  SELECT source_group_id, invoice_no, trim(account_no) AS account_no, bill_date,
    (SELECT count(*) FROM report_requests r
     WHERE NOT r.trial AND trim(r.customer) = trim(h.source_group_id) AND trim(r.invoice_no) = trim(h.invoice_no)) AS requests,
    (SELECT count(*) FROM report_requests r
     WHERE NOT r.trial AND trim(r.customer) = trim(h.source_group_id) AND trim(r.invoice_no) = trim(h.invoice_no)
       AND trim(r.file_name) IN (SELECT trim(file_name) FROM report_files WHERE lower(trim(area)) = 'closed')) AS rendered,
    (SELECT count(*) FROM attachments a
     WHERE lower(trim(a.kind)) = 'report' AND trim(a.invoice_no) = trim(h.invoice_no)) AS stored
  FROM heads h WHERE product IS NOT NULL)
SELECT *, CASE WHEN stored > 0 THEN 'stored' WHEN rendered > 0 THEN 'rendered'
               WHEN requests > 0 THEN 'requested' ELSE 'billed' END AS stage
FROM counted
