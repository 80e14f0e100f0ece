vat_now AS (
  SELECT coalesce((SELECT CAST(rate * 1000 AS BIGINT) FROM vat_rates
                   WHERE valid_from <= TIMESTAMP '2025-01-31 00:00:00'
                     AND (valid_to IS NULL OR valid_to > TIMESTAMP '2025-01-31 00:00:00')
                   ORDER BY valid_from DESC, rate_id DESC LIMIT 1), 0) AS v
)
