runs_k AS (
  SELECT run_id, group_id, period, upper(trim(product)) AS run_product, upper(trim(source_group_id)) AS run_sgid,
         period_start, coalesce(period_end, DATE '2099-12-31') AS run_end, strftime(period_start, '%m%y') AS run_ref,
         vat_exempt, extract_type
  FROM billing_runs WHERE active
),
bills_d AS (SELECT DISTINCT * FROM bills),
period_bills AS (
  SELECT r.run_id, r.group_id, r.period, r.run_product, r.extract_type, r.vat_exempt,
         b.bill_id, b.invoice_no, b.account_no, b.source_group_id
  FROM bills_d b JOIN runs_k r
    ON upper(trim(b.source_group_id)) = r.run_sgid
   AND CASE upper(trim(b.source_system)) WHEN 'VSRC' THEN 'VOICE' WHEN 'CSRC' THEN 'CIRCUIT' END = r.run_product
   AND ((r.run_product = 'VOICE' AND trim(b.bill_ref) = r.run_ref)
        OR (r.run_product = 'CIRCUIT' AND b.bill_date BETWEEN r.period_start AND r.run_end))
  WHERE upper(trim(b.doc_kind)) = 'INV'
),
rules_eff AS (
  SELECT r.run_id, d.rule_id, trim(d.code) AS code, d.category, d.seq
  FROM billing_runs r JOIN discount_rules d
    ON d.group_id = r.group_id AND upper(trim(d.product)) = upper(trim(r.product))
   AND d.valid_from <= r.period_start AND (d.valid_to IS NULL OR r.period_start <= d.valid_to)
),
run_rules AS (
  SELECT e.run_id, e.rule_id, e.code, e.seq, lower(trim(d.category)) AS category, d.share_pct, d.rate_pct,
         trim(d.lead_account) AS lead_account, d.has_exclusions,
         list_transform(d.excluded_accounts, lambda x: trim(x)) AS excl, r.vat_exempt
  FROM rules_eff e JOIN discount_rules d USING (rule_id) JOIN runs_k r USING (run_id)
),
run_inv AS (SELECT DISTINCT run_id, source_group_id, invoice_no, trim(account_no) AS account_no FROM period_bills),
eligible AS (
  SELECT rr.*, a.account_no
  FROM run_rules rr JOIN (SELECT DISTINCT run_id, account_no FROM run_inv) a USING (run_id)
  WHERE NOT (rr.has_exclusions AND coalesce(list_contains(rr.excl, a.account_no), false))
    AND (rr.lead_account IS NULL OR rr.lead_account <> a.account_no)
)
