-- uses: invoices
WITH t AS (
  SELECT *, CAST(one_off + recurring + usage + misc + source_discount AS DECIMAL(18,2)) AS charges_total FROM rollup)
SELECT source_group_id, invoice_no, account_no, net, charges_total,
       CAST(net - charges_total AS DECIMAL(18,2)) AS difference, 'E8' AS type
FROM t WHERE net <> charges_total
