-- uses: runs
WITH x AS (SELECT 1)
SELECT run_id, rule_id, code, category, seq FROM rules_eff
