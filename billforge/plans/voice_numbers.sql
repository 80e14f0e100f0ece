-- uses: invoices, allocation
WITH f AS (SELECT *, upper(trim(vpn_flag)) AS flag, CAST(coalesce(charge, 0) AS DECIMAL(18,3)) AS ch FROM alloc)
SELECT number_id, invoice_no AS Source_Invoice_No, trim(number) AS Billing_Number, flag AS Gvpn_Ind,
  cost_centre AS Cost_Centre, minutes AS Duration_Minutes, seconds AS Duration_Seconds, calls AS Number_Of_Calls,
  CASE WHEN flag = 'Y' THEN CAST(0 AS DECIMAL(18,3)) ELSE ch END AS Billing_Charge_PSTN,
  CASE WHEN flag = 'Y' THEN ch ELSE CAST(0 AS DECIMAL(18,3)) END AS Billing_Charge_VPN,
  ch AS Bill_Number_Charge, share AS Bill_Number_Discount, total AS Bill_Number_Total
FROM f
