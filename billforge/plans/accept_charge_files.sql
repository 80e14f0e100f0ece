-- uses: supplier
WITH x AS (SELECT 1)
SELECT file_path, service_ref, seq, detail_lines, trailer_count, accepted FROM sup_accept
