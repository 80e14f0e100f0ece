WITH b AS (SELECT DISTINCT * FROM bills),
p AS (SELECT *, coalesce(CASE upper(trim(source_system)) WHEN 'VSRC' THEN 'VOICE' WHEN 'CSRC' THEN 'CIRCUIT' END, 'OTHER') AS product,
             CAST(date_trunc('month', bill_date) AS DATE) AS month, upper(trim(doc_kind)) AS k FROM b)
SELECT source_group_id, product, month,
  count(DISTINCT invoice_no) FILTER (WHERE k = 'INV') AS invoices,
  CAST(sum(net) FILTER (WHERE k = 'INV') AS DECIMAL(18,2)) AS net,
  CAST(sum(vat) FILTER (WHERE k = 'INV') AS DECIMAL(18,2)) AS vat,
  CAST(sum(total) FILTER (WHERE k = 'INV') AS DECIMAL(18,2)) AS total,
  count(*) FILTER (WHERE k = 'CRN') AS credit_notes,
  CAST(sum(total) FILTER (WHERE k = 'CRN') AS DECIMAL(18,2)) AS credit_total
FROM p GROUP BY ALL
