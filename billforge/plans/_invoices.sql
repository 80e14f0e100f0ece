heads AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT b.*,
           CASE upper(trim(source_system)) WHEN 'VSRC' THEN 'VOICE' WHEN 'CSRC' THEN 'CIRCUIT' END AS product,
           row_number() OVER (PARTITION BY source_group_id, invoice_no ORDER BY extracted_at DESC, bill_id DESC) AS rn
    FROM bills b WHERE upper(trim(doc_kind)) = 'INV') WHERE rn = 1
),
charges_k AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT c.*, lower(trim(charge_kind)) AS kind,
           row_number() OVER (PARTITION BY charge_id ORDER BY extracted_at DESC) AS rn
    FROM source_charges c) WHERE rn = 1
),
classified0 AS (
  SELECT c.*, h.product, h.bill_ref, h.bill_date AS header_bill_date, h.account_no AS header_account_no,
    CASE c.kind WHEN 'install' THEN 'install' WHEN 'rental' THEN 'rental'
      WHEN 'easy_quarterly' THEN 'easy_quarterly' WHEN 'callink' THEN 'callink' WHEN 'vpn' THEN 'vpn'
      WHEN 'call' THEN 'call' WHEN 'easy_usage' THEN 'easy_usage'
      WHEN 'authcode' THEN CASE WHEN starts_with(trim(c.description), 'AUTH') THEN 'authcode' ELSE 'special' END
      WHEN 'sundry' THEN 'sundry' WHEN 'volume_discount' THEN 'source_discount' END AS bucket,
    CAST(coalesce(c.amount, 0)
         + CASE WHEN c.kind IN ('call', 'easy_usage') THEN coalesce(c.prev_amount, 0)
                WHEN c.kind = 'easy_quarterly' THEN coalesce(c.discount, 0) ELSE 0 END AS DECIMAL(18,2)) AS signed_amount
  FROM charges_k c JOIN heads h USING (source_group_id, invoice_no)
  WHERE h.product IS NOT NULL AND (h.product <> 'CIRCUIT' OR c.kind IN ('install', 'rental', 'sundry'))
),
classified AS (
  SELECT *,
    CASE bucket
      WHEN 'install' THEN CASE WHEN product = 'CIRCUIT' THEN 'PINS' ELSE 'VINS' END
      WHEN 'rental' THEN CASE WHEN product = 'CIRCUIT' THEN 'PREN' ELSE 'VREN' END
      WHEN 'callink' THEN 'VCAL' WHEN 'vpn' THEN 'VVPN' WHEN 'call' THEN 'VPST' WHEN 'easy_usage' THEN 'VESY'
      WHEN 'authcode' THEN 'VATH' WHEN 'special' THEN 'VSPE'
      WHEN 'sundry' THEN CASE WHEN product = 'CIRCUIT' THEN 'PSUN' ELSE 'VSUN' END
      WHEN 'source_discount' THEN 'VVOL' END AS type_code,
    CASE bucket WHEN 'install' THEN 'one_off' WHEN 'rental' THEN 'recurring' WHEN 'easy_quarterly' THEN 'recurring'
      WHEN 'special' THEN 'misc' WHEN 'sundry' THEN 'misc' WHEN 'source_discount' THEN 'source_discount'
      ELSE 'usage' END AS rollup
  FROM classified0 WHERE bucket IS NOT NULL
),
rollup0 AS (
  SELECT h.source_group_id, h.invoice_no, h.product, h.bill_ref, h.account_no, h.bill_date, h.net, h.bill_id,
    CAST(coalesce(sum(signed_amount) FILTER (WHERE bucket = 'install'), 0) AS DECIMAL(18,2)) AS install,
    CAST(coalesce(sum(signed_amount) FILTER (WHERE bucket = 'rental'), 0) AS DECIMAL(18,2)) AS rental,
    CAST(coalesce(sum(signed_amount) FILTER (WHERE bucket = 'easy_quarterly'), 0) AS DECIMAL(18,2)) AS easy_quarterly,
    CAST(coalesce(sum(signed_amount) FILTER (WHERE bucket = 'callink'), 0) AS DECIMAL(18,2)) AS callink,
    CAST(coalesce(sum(signed_amount) FILTER (WHERE bucket = 'vpn'), 0) AS DECIMAL(18,2)) AS vpn,
    CAST(coalesce(sum(signed_amount) FILTER (WHERE bucket = 'call'), 0) AS DECIMAL(18,2)) AS call,
    CAST(coalesce(sum(signed_amount) FILTER (WHERE bucket = 'easy_usage'), 0) AS DECIMAL(18,2)) AS easy_usage,
    CAST(coalesce(sum(signed_amount) FILTER (WHERE bucket = 'authcode'), 0) AS DECIMAL(18,2)) AS authcode,
    CAST(coalesce(sum(signed_amount) FILTER (WHERE bucket = 'special'), 0) AS DECIMAL(18,2)) AS special,
    CAST(coalesce(sum(signed_amount) FILTER (WHERE bucket = 'sundry'), 0) AS DECIMAL(18,2)) AS sundry,
    CAST(coalesce(sum(signed_amount) FILTER (WHERE bucket = 'source_discount'), 0) AS DECIMAL(18,2)) AS source_discount,
    count(c.charge_id) AS charge_count
  FROM heads h LEFT JOIN classified c USING (source_group_id, invoice_no)
  WHERE h.product IS NOT NULL
  GROUP BY ALL
),
rollup AS (
  SELECT *, install AS one_off, CAST(rental + easy_quarterly AS DECIMAL(18,2)) AS recurring,
    CAST(callink + vpn + call + easy_usage + authcode AS DECIMAL(18,2)) AS usage,
    CAST(special + sundry AS DECIMAL(18,2)) AS misc
  FROM rollup0
)
