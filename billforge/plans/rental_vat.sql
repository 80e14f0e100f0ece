-- uses: vat, invoices, rentalvat
WITH x AS (SELECT 1)
SELECT charge_id, invoice_no, product, CAST(CAST(net_u AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS net,
       CAST(CAST(vat_u AS DECIMAL(18,0)) * 0.001 AS DECIMAL(18,3)) AS vat,
       CAST(CAST(net_u * 10 + vat_u AS DECIMAL(18,0)) * 0.001 AS DECIMAL(18,3)) AS total
FROM rvat
