SELECT attachment_id,
  CAST(CASE lower(trim(kind)) WHEN 'report' THEN 1 WHEN 'monthly_cdr' THEN 2 WHEN 'daily_cdr' THEN 3 WHEN 'other' THEN 4 END AS INTEGER)
    AS section,
  account_no, invoice_no, location, name
FROM attachments
WHERE trim(source) = 'MMS'
  AND (CASE WHEN lower(trim(kind)) = 'daily_cdr' THEN attachment_date ELSE tax_point END)
      BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
