rv_ex AS (
  SELECT upper(trim(source_group_id)) AS g, bool_or(coalesce(vat_exempt, false)) AS ex FROM billing_runs GROUP BY ALL
),
rv_base AS (
  SELECT c.charge_id, c.invoice_no, c.product, CAST(coalesce(c.amount, 0) * 100 AS HUGEINT) AS net_u,
         coalesce(x.ex, false) AS ex, CAST(coalesce(c.vat, 0) * 100 AS HUGEINT) AS src_vat_u
  FROM classified c LEFT JOIN rv_ex x ON x.g = upper(trim(c.source_group_id)) WHERE c.kind = 'rental'
),
rvat AS (
  SELECT *, CASE WHEN ex THEN 0 WHEN product = 'CIRCUIT' THEN (net_u * (SELECT v FROM vat_now)) // 100
                 ELSE src_vat_u * 10 END AS vat_u
  FROM rv_base
)
