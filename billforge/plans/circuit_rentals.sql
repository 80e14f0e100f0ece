-- uses: vat, invoices, rentalvat
WITH x AS (SELECT 1)
SELECT c.charge_id, c.bill_ref AS Bill_Period_Ref, c.account_no AS Source_Account_No, c.invoice_no AS Source_Invoice_No,
  c.header_bill_date AS Billed_Date, c.start_date AS Period_Start_Date, c.stop_date AS Period_End_Date,
  trim(c.description) AS Circuit_Description, c.a_end AS A_End, c.b_end AS B_End,
  TRY_CAST(trim(c.circuit_length) AS DECIMAL(18,3)) AS Circuit_Length, c.amount AS Net_Amount,
  CAST(CAST(r.vat_u AS DECIMAL(18,0)) * 0.001 AS DECIMAL(18,3)) AS VAT_Amount,
  CAST(CAST(r.net_u * 10 + r.vat_u AS DECIMAL(18,0)) * 0.001 AS DECIMAL(18,3)) AS Total_Amount,
  c.circuit_ref AS Circuit_Reference, c.contract_no AS Contract_Number
FROM classified c LEFT JOIN rvat r USING (charge_id) WHERE c.type_code = 'PREN'
