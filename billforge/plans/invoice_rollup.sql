-- uses: invoices
WITH x AS (SELECT 1)
SELECT source_group_id, invoice_no, product, install, rental, easy_quarterly, callink, vpn, call, easy_usage,
       authcode, special, sundry, source_discount, one_off, recurring, usage, misc, charge_count
FROM rollup
