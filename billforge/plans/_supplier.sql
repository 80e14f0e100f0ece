sup_l AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path, line_no ORDER BY line_id) AS rn
    FROM landed_lines WHERE starts_with(file_path, 'inbound/supplier/')) WHERE rn = 1
),
sup_f AS (
  SELECT file_path, count(DISTINCT entry_name) AS n_entries, min(entry_name) AS entry,
         max(CASE WHEN entry_name IS NULL THEN 1 ELSE 0 END) AS null_entry
  FROM sup_l GROUP BY 1
),
sup_p AS (
  SELECT *, string_split(name, '_') AS parts FROM (
    SELECT *, regexp_replace(regexp_extract(file_path, '[^/]*$'), '\.zip$', '') AS name FROM sup_f)
),
sup_r AS (
  SELECT *, parts[1] AS ref, parts[2] AS date_text, parts[3] AS seq_text, string_split(parts[1], '-') AS ref_parts
  FROM sup_p
),
sup_s AS (
  SELECT *, coalesce(len(parts) = 3 AND len(ref_parts) >= 3 AND regexp_full_match(ref_parts[-1], '[0-9]+')
                     AND regexp_full_match(seq_text, '[0-9]+'), false) AS name_ok,
         CAST(try_strptime(date_text, '%Y%m%d') AS DATE) AS fdate
  FROM sup_r
),
sup_n0 AS (
  SELECT *, coalesce(regexp_full_match(date_text, '20[0-9]{6}') AND fdate IS NOT NULL, false) AS date_ok,
         coalesce(n_entries = 1 AND null_entry = 0 AND lower(entry) = lower(name || '.csv'), false) AS entry_ok
  FROM sup_s
),
sup_names AS (
  SELECT file_path, CASE WHEN name_ok AND date_ok THEN ref END AS service_ref,
         CASE WHEN name_ok AND date_ok THEN fdate END AS file_date,
         CASE WHEN name_ok AND date_ok THEN TRY_CAST(seq_text AS INTEGER) END AS seq,
         name_ok AND date_ok AND entry_ok AS valid,
         CASE WHEN NOT name_ok THEN 'bad name' WHEN NOT date_ok THEN 'bad date' WHEN NOT entry_ok THEN 'bad entry' END AS reason,
         seq_text
  FROM sup_n0
),
sup_y AS (
  SELECT l.file_path, l.line_no, string_split(l.line, '|') AS f, n.service_ref, n.file_date, n.seq_text
  FROM sup_l l JOIN sup_names n USING (file_path) WHERE n.valid
),
sup_checked AS (
  SELECT *, CASE WHEN is_t THEN
              CASE WHEN len(f) <> 4 THEN 'too many fields' WHEN f[1] <> service_ref THEN 'bad ref'
                   WHEN f[3] <> seq_text THEN 'bad sequence' WHEN NOT regexp_full_match(f[4], '[0-9]+') THEN 'bad count' END
            ELSE CASE WHEN len(f) > 14 THEN 'too many fields' WHEN f[1] <> service_ref THEN 'bad ref'
                      WHEN list_contains(f, '') THEN 'blank field' END END AS reason
  FROM (SELECT *, coalesce(f[2] = strftime(file_date, '%Y%m%d'), false) AS is_t FROM sup_y)
),
sup_per AS (
  SELECT file_path, count(*) FILTER (WHERE NOT is_t) AS detail_lines, count(*) FILTER (WHERE is_t) AS trailers,
         max(line_no) FILTER (WHERE is_t) AS t_line, max(line_no) FILTER (WHERE NOT is_t) AS last_detail,
         max(CASE WHEN is_t THEN TRY_CAST(f[4] AS BIGINT) END) AS cnt,
         min(CASE WHEN reason IS NULL THEN 1 ELSE 0 END) AS all_valid
  FROM sup_checked GROUP BY 1
),
sup_accept AS (
  SELECT n.file_path, n.service_ref, n.seq, CAST(coalesce(p.detail_lines, 0) AS BIGINT) AS detail_lines,
         CASE WHEN p.trailers = 1 THEN p.cnt END AS trailer_count,
         coalesce(n.valid AND p.trailers = 1 AND p.all_valid = 1 AND (p.last_detail IS NULL OR p.last_detail < p.t_line)
                  AND p.cnt = p.detail_lines, false) AS accepted
  FROM sup_names n LEFT JOIN sup_per p USING (file_path)
)
