-- uses: supplier
WITH arr AS (SELECT file_path, min(arrived_at) AS arrived_at FROM sup_l GROUP BY 1),
fa AS (SELECT a.*, arr.arrived_at FROM sup_accept a JOIN arr USING (file_path) WHERE a.accepted),
c AS (SELECT *, row_number() OVER (PARTITION BY service_ref, seq ORDER BY arrived_at, file_path) = 1 AS cand FROM fa),
k AS (SELECT file_path, seq = row_number() OVER (PARTITION BY service_ref ORDER BY seq) AS ok FROM c WHERE cand AND seq >= 1)
SELECT c.file_path, c.service_ref, c.seq, coalesce(k.ok, false) AS in_sequence FROM c LEFT JOIN k USING (file_path)
