-- uses: invoices
WITH x AS (SELECT 1)
SELECT charge_id, bill_ref AS Bill_Period_Ref, account_no AS Source_Account_No, invoice_no AS Source_Invoice_No, header_bill_date AS Billed_Date,
  charge_date AS Charge_Date, contract_no AS Contract_Number, circuit_ref AS Circuit_Ref, trim(description) AS Charge_Description, quantity AS Charge_Quantity, amount AS Charge_Amount
FROM classified WHERE type_code = 'PINS'
