-- uses: invoices
WITH notes AS (
  SELECT *, CASE upper(trim(source_system)) WHEN 'VSRC' THEN 'VOICE' WHEN 'CSRC' THEN 'CIRCUIT' END AS product
  FROM (SELECT DISTINCT * FROM bills WHERE upper(trim(doc_kind)) = 'CRN')),
posted AS (
  SELECT * FROM notes
  QUALIFY row_number() OVER (PARTITION BY source_group_id, product, trim(invoice_no) ORDER BY bill_date, bill_id) = 1),
documents AS (
  SELECT source_group_id, bill_date, net, coalesce(vat, 0) AS vat FROM heads WHERE product IS NOT NULL
  UNION ALL SELECT source_group_id, bill_date, net, coalesce(vat, 0) FROM posted WHERE product IS NOT NULL),
rated AS (
  SELECT *, CASE WHEN EXISTS (SELECT 1 FROM billing_runs r WHERE r.vat_exempt
                              AND upper(trim(r.source_group_id)) = upper(trim(d.source_group_id))) THEN 0.000
                 ELSE coalesce((SELECT max_by(rate, (valid_from, rate_id)) FROM vat_rates v
                                WHERE v.valid_from <= d.bill_date AND (v.valid_to IS NULL OR v.valid_to > d.bill_date)), 0)
            END::DECIMAL(6,3) AS rate
  FROM documents d),
due AS (SELECT *, round(net * rate, 2)::DECIMAL(18,2) AS vat_due FROM rated)
SELECT date_trunc('month', bill_date)::DATE AS month, rate, count(*) AS documents, sum(net)::DECIMAL(18,2) AS net,
  sum(vat)::DECIMAL(18,2) AS vat, sum(vat_due)::DECIMAL(18,2) AS vat_due,
  (sum(vat) - sum(vat_due))::DECIMAL(18,2) AS difference, count(*) FILTER (WHERE vat <> vat_due) AS wrong
FROM due GROUP BY ALL
