-- uses: invoicefile
WITH x AS (SELECT 1)
SELECT file_path, line_no, invoice_ref, account_no, circuit_ref, charge_code, description, start_date, end_date,
       quantity, amount
FROM if_ch
