WITH n AS (SELECT DISTINCT * FROM bills WHERE upper(trim(doc_kind)) = 'CRN'),
p AS (SELECT *, CASE upper(trim(source_system)) WHEN 'VSRC' THEN 'VOICE' WHEN 'CSRC' THEN 'CIRCUIT' END AS product,
             trim(invoice_no) AS docket_no FROM n)
SELECT bill_id, source_group_id, product, docket_no, account_no, 'PADJ' AS charge_type,
  CASE WHEN row_number() OVER (PARTITION BY source_group_id, product, docket_no ORDER BY bill_date, bill_id) = 1
       THEN 'POSTED' ELSE 'DUPLICATE' END AS status,
  bill_date AS raised, net, vat, total
FROM p
