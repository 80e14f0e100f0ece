-- uses: invoices
WITH x AS (SELECT 1)
SELECT charge_id, bill_ref AS Bill_Period_Ref, account_no AS Source_Account_No, invoice_no AS Source_Invoice_No, header_bill_date AS Billed_Date,
  start_date AS Curr_Period_Start_Date, stop_date AS Curr_Period_End_Date, amount AS Total_Usage_Charges
FROM classified WHERE type_code = 'VVPN'
