-- uses: invoices
WITH rentals AS (
  SELECT upper(trim(circuit_ref)) AS circuit_ref, start_date, stop_date, signed_amount FROM classified
  WHERE bucket = 'rental' AND signed_amount > 0 AND start_date <= stop_date AND trim(circuit_ref) <> ''),
covered AS (
  SELECT circuit_ref, day, count(*) AS times
  FROM (SELECT circuit_ref, unnest(generate_series(start_date, stop_date, INTERVAL 1 DAY)) AS day FROM rentals) GROUP BY ALL),
billed AS (SELECT circuit_ref, count(*) AS billed_days, count(*) FILTER (WHERE times > 1) AS repeated_days FROM covered GROUP BY ALL),
circuits AS (
  SELECT circuit_ref, count(*) AS rentals, sum(signed_amount)::DECIMAL(18,2) AS amount,
         min(start_date) AS first_day, max(stop_date) AS last_day FROM rentals GROUP BY ALL)
SELECT circuit_ref, rentals, amount, first_day, last_day, billed_days, repeated_days,
       (last_day - first_day) + 1 - billed_days AS gap_days
FROM circuits JOIN billed USING (circuit_ref)
