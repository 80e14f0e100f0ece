-- uses: runs
WITH f AS (
  SELECT *, min(period) OVER (PARTITION BY group_id, run_product, source_group_id, invoice_no) AS first_period
  FROM period_bills)
SELECT run_id, bill_id, invoice_no FROM f
WHERE coalesce(starts_with(upper(trim(extract_type)), 'F'), false) OR period <= first_period
