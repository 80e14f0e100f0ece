acct_tot AS (
  SELECT ri.run_id, ri.account_no, sum(install) AS install, sum(rental) AS rental, sum(callink) AS callink,
         sum(vpn) AS vpn, sum(call) AS call, sum(easy_usage) AS easy_usage, sum(authcode) AS authcode,
         sum(special) AS special, sum(sundry) AS sundry, sum(usage) AS usage
  FROM run_inv ri JOIN rollup USING (source_group_id, invoice_no) GROUP BY ALL
),
acct_base AS (
  SELECT e.*, CAST(CASE e.category WHEN 'install' THEN t.install WHEN 'rental' THEN t.rental
      WHEN 'callink' THEN t.callink WHEN 'vpn' THEN t.vpn WHEN 'call' THEN t.call
      WHEN 'easy_usage' THEN t.easy_usage WHEN 'authcode' THEN t.authcode WHEN 'all_usage' THEN t.usage
      WHEN 'special' THEN t.special WHEN 'sundry' THEN t.sundry END AS DECIMAL(18,2)) AS base
  FROM eligible e JOIN acct_tot t USING (run_id, account_no)
),
acct_n AS (
  SELECT *, (-(CAST(base * 100 AS HUGEINT) * CAST(share_pct * 100 AS HUGEINT) * CAST(rate_pct * 100 AS HUGEINT)))
            // 10000000 AS n_u
  FROM acct_base WHERE base IS NOT NULL AND base <> 0
),
acct_disc AS (
  SELECT run_id, rule_id, account_no, code, seq, base,
         CAST(round(CAST(n_u AS DECIMAL(18,0)) * 0.001, 2) AS DECIMAL(18,2)) AS net,
         CAST(round(CAST((n_u * CASE WHEN vat_exempt THEN 0 ELSE (SELECT v FROM vat_now) END) // 1000 AS DECIMAL(18,0))
                    * 0.001, 2) AS DECIMAL(18,2)) AS vat
  FROM acct_n
),
run_tot AS (
  SELECT run_id, sum(install) AS install, sum(rental) AS rental, sum(callink) AS callink, sum(vpn) AS vpn,
         sum(call) AS call, sum(easy_usage) AS easy_usage, sum(authcode) AS authcode, sum(special) AS special,
         sum(sundry) AS sundry, sum(usage) AS usage
  FROM acct_tot GROUP BY run_id
),
lead_inv AS (SELECT run_id, account_no AS lead_account, min(invoice_no) AS invoice_no FROM run_inv GROUP BY ALL),
lead_b AS (
  SELECT lr.*, li.invoice_no,
    CAST(coalesce(CASE lr.category WHEN 'install' THEN rt.install WHEN 'rental' THEN rt.rental
        WHEN 'callink' THEN rt.callink WHEN 'vpn' THEN rt.vpn WHEN 'call' THEN rt.call
        WHEN 'easy_usage' THEN rt.easy_usage WHEN 'authcode' THEN rt.authcode WHEN 'all_usage' THEN rt.usage
        WHEN 'special' THEN rt.special WHEN 'sundry' THEN rt.sundry END, 0)
      - CASE WHEN lr.has_exclusions AND coalesce(list_contains(lr.excl, lr.lead_account), false)
             THEN coalesce(CASE lr.category WHEN 'install' THEN lt.install WHEN 'rental' THEN lt.rental
                  WHEN 'callink' THEN lt.callink WHEN 'vpn' THEN lt.vpn WHEN 'call' THEN lt.call
                  WHEN 'easy_usage' THEN lt.easy_usage WHEN 'authcode' THEN lt.authcode
                  WHEN 'all_usage' THEN lt.usage WHEN 'special' THEN lt.special WHEN 'sundry' THEN lt.sundry END, 0)
             ELSE 0 END AS DECIMAL(18,2)) AS base0
  FROM run_rules lr
  LEFT JOIN run_tot rt ON rt.run_id = lr.run_id
  LEFT JOIN acct_tot lt ON lt.run_id = lr.run_id AND lt.account_no = lr.lead_account
  LEFT JOIN lead_inv li ON li.run_id = lr.run_id AND li.lead_account = lr.lead_account
  WHERE lr.lead_account IS NOT NULL
),
lead_n AS (
  SELECT *, (-(CAST(base0 * 100 AS HUGEINT) * CAST(share_pct * 100 AS HUGEINT) * CAST(rate_pct * 100 AS HUGEINT)))
            // 100000000 AS net_u
  FROM lead_b
),
lead_v AS (
  SELECT *, (net_u * CASE WHEN vat_exempt THEN 0 ELSE (SELECT v FROM vat_now) END) // 1000 AS vat_u FROM lead_n
),
lead_disc AS (
  SELECT run_id, rule_id, lead_account, invoice_no, code, seq,
         CASE WHEN invoice_no IS NULL THEN 'FAILED' ELSE 'APPLIED' END AS status,
         CASE WHEN invoice_no IS NOT NULL THEN base0 END AS base,
         CASE WHEN invoice_no IS NOT NULL THEN CAST(CAST(net_u AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END AS net,
         CASE WHEN invoice_no IS NOT NULL THEN CAST(CAST(vat_u AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END AS vat
  FROM lead_v
)
