alloc_voice AS (SELECT invoice_no, vpn + easy_usage + call AS pool, source_discount AS disc FROM rollup WHERE product = 'VOICE'),
alloc_j AS (
  SELECT n.*, v.pool, v.disc FROM billing_numbers n JOIN alloc_voice v USING (invoice_no)
  WHERE length(trim(n.number)) > 0
),
alloc AS (
  SELECT *, CAST(CAST(share_u AS DECIMAL(18,0)) * 0.00001 AS DECIMAL(18,5)) AS share,
    CAST(coalesce(charge, 0) + round(CAST(CAST(share_u AS DECIMAL(18,0)) * 0.00001 AS DECIMAL(18,5)), 4) AS DECIMAL(18,4)) AS total
  FROM (SELECT *, CASE WHEN pool = 0 THEN 0 ELSE
          (CAST(coalesce(charge, 0) * 1000 AS HUGEINT) * CAST(disc * 100 AS HUGEINT) * 100) // CAST(pool * 100 AS HUGEINT)
        END AS share_u FROM alloc_j)
)
