-- uses: invoices
WITH x AS (SELECT 1)
SELECT charge_id, bill_ref AS Bill_Period_Ref, account_no AS Source_Account_No, invoice_no AS Source_Invoice_No, header_bill_date AS Billed_Date,
  charge_date AS Qtrly_Charge_Date, amount AS Qtrly_Charge, discount_date AS Qtrly_Discount_Date, discount AS Qtrly_Discount_Amount
FROM classified WHERE bucket = 'easy_quarterly'
