-- uses: runs
WITH x AS (SELECT 1)
SELECT run_id, rule_id, account_no FROM eligible
