WITH b AS (SELECT DISTINCT bill_id, extracted_at FROM bills),
m AS (
  SELECT b.bill_id, v.rate,
         row_number() OVER (PARTITION BY b.bill_id ORDER BY v.valid_from DESC NULLS LAST, v.rate_id DESC NULLS LAST) AS rn
  FROM b LEFT JOIN vat_rates v
    ON v.valid_from <= b.extracted_at AND (v.valid_to IS NULL OR v.valid_to > b.extracted_at))
SELECT bill_id, CAST(coalesce(rate, 0) AS DECIMAL(6,3)) AS rate, CAST(coalesce(rate, 0) * 1000 AS BIGINT) AS rate_x1000
FROM m WHERE rn = 1
