-- uses: supplier
WITH x AS (SELECT 1)
SELECT file_path, line_no, CASE WHEN is_t THEN 'trailer' ELSE 'detail' END AS line_kind, reason IS NULL AS valid, reason
FROM sup_checked
