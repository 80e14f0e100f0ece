-- uses: invoices
WITH x AS (SELECT 1)
SELECT charge_id, source_group_id, invoice_no, product, type_code, bucket, rollup, signed_amount AS amount
FROM classified
