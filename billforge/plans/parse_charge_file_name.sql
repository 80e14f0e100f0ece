-- uses: supplier
WITH x AS (SELECT 1)
SELECT file_path, service_ref, file_date, seq, valid, reason FROM sup_names
