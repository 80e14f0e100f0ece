-- uses: runs
WITH x AS (SELECT 1)
SELECT run_id, group_id, period, 'E1' AS type, 'OPEN' AS status
FROM runs_k WHERE run_product = 'VOICE' AND run_id NOT IN (SELECT run_id FROM period_bills)
