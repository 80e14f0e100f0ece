-- uses: invoices
WITH x AS (SELECT 1)
SELECT charge_id, bill_ref AS Bill_Period_Ref, account_no AS Source_Account_No, invoice_no AS Source_Invoice_No, header_bill_date AS Billed_Date,
  start_date AS Curr_Period_Start_Date, stop_date AS Curr_Period_End_Date, amount AS Curr_Period_Usage_Total, prev_start AS Prev_Period_Start_Date, prev_stop AS Prev_Period_End_Date, prev_amount AS Prev_Period_Usage_Total, CAST(coalesce(amount, 0) + coalesce(prev_amount, 0) AS DECIMAL(18,2)) AS Total_Usage_Charges
FROM classified WHERE type_code = 'VPST'
