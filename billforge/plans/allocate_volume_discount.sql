-- uses: invoices, allocation
WITH x AS (SELECT 1)
SELECT number_id, invoice_no, number, charge, share, total FROM alloc
