-- uses: invoices
WITH x AS (SELECT 1)
SELECT source_group_id, invoice_no AS Source_Invoice_No, bill_ref AS Bill_Period_Ref, account_no AS Source_Account_No,
  bill_date AS Billed_Date, callink AS Callink_Charges, vpn AS VPN_Charges, call AS Call_Charges,
  easy_usage AS Easy_Usage_Charges, authcode AS AuthCode_Charges,
  CAST(callink + vpn + call + easy_usage + authcode AS DECIMAL(18,2)) AS Usage_Charges
FROM rollup WHERE product = 'VOICE'
