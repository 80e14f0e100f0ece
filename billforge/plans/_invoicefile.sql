if_l AS (
  SELECT file_path, line_no, line FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path, line_no ORDER BY line_id) AS rn
    FROM landed_lines WHERE starts_with(file_path, 'inbound/invoice/')) WHERE rn = 1
),
if_t AS (
  SELECT *, substring(line, 1, 4) AS rec,
         lag(substring(line, 1, 4)) OVER w AS prev_rec, row_number() OVER w AS rk, lead(line_no) OVER w AS nxt
  FROM if_l WINDOW w AS (PARTITION BY file_path ORDER BY line_no)
),
if_e AS (
  SELECT *, CASE WHEN rk = 1 AND rec <> 'AAAA' THEN 1 WHEN rk > 1 AND rec = 'AAAA' THEN 2
                 WHEN prev_rec IN ('AAAA', '9999') AND rec NOT IN ('1000', 'ZZZZ') THEN 3
                 WHEN nxt IS NULL AND rec <> 'ZZZZ' THEN 4 END AS err
  FROM if_t
),
if_b0 AS (
  SELECT *,
    last_value(CASE WHEN rec = '1000' THEN line_no END IGNORE NULLS) OVER (PARTITION BY file_path ORDER BY line_no
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS block_line_no,
    last_value(CASE WHEN rec = '9999' THEN line_no END IGNORE NULLS) OVER (PARTITION BY file_path ORDER BY line_no
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_close
  FROM if_e
),
if_b1 AS (
  SELECT *, last_value(CASE WHEN rec = '3110' THEN trim(substring(line, 235, 19)) END IGNORE NULLS)
              OVER (PARTITION BY file_path, block_line_no ORDER BY line_no
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS internal_ref
  FROM if_b0 WHERE block_line_no IS NOT NULL AND (prev_close IS NULL OR prev_close < block_line_no)
),
if_fe AS (SELECT file_path, min(line_no) FILTER (WHERE err IS NOT NULL) AS first_err FROM if_e GROUP BY 1),
if_closed AS (
  SELECT c.file_path, c.block_line_no
  FROM (SELECT file_path, block_line_no, min(line_no) AS close_no FROM if_b1 WHERE rec = '9999' GROUP BY ALL) c
  JOIN if_fe USING (file_path) WHERE if_fe.first_err IS NULL OR c.close_no < if_fe.first_err
),
if_hd AS (
  SELECT file_path, line_no AS block_line_no, trim(substring(line, 828, 47)) AS account_no,
         trim(substring(line, 972, 24)) AS invoice_ref, trim(substring(line, 1066, 8)) AS block_start
  FROM if_e WHERE rec = '1000'
),
if_blk AS (
  SELECT b.*, h.account_no, h.invoice_ref, h.block_start
  FROM if_b1 b JOIN if_closed USING (file_path, block_line_no) JOIN if_hd h USING (file_path, block_line_no)
),
if_cm AS (
  SELECT source_code, target_code FROM (
    SELECT *, row_number() OVER (PARTITION BY source_code ORDER BY map_id) AS rn
    FROM code_mappings WHERE lower(trim(kind)) = 'circuit') WHERE rn = 1
),
if_am AS (
  SELECT account_no, group_id, invoice_prefix FROM (
    SELECT trim(source_code) AS account_no, group_id, invoice_prefix,
           row_number() OVER (PARTITION BY trim(source_code) ORDER BY map_id) AS rn
    FROM code_mappings WHERE lower(trim(kind)) = 'account') WHERE rn = 1
),
if_ch AS (
  SELECT b.file_path, b.block_line_no, b.line_no, b.invoice_ref, b.account_no,
    CASE WHEN b.internal_ref IS NULL THEN NULL
         ELSE replace(replace(coalesce(m.target_code, 'NO MAPPING RECORD'), '[', ''), ']', '') END AS circuit_ref,
    CASE b.rec WHEN '3210' THEN 'PREN' WHEN '3231' THEN 'PREN' WHEN '3320' THEN 'PUSG' WHEN '3361' THEN 'PUSG'
               ELSE 'PINS' END AS charge_code,
    CASE WHEN b.rec IN ('3231', '3361', '3281') THEN trim(substring(b.line, 15, 80))
         WHEN b.rec = '3320' THEN trim(substring(b.line, 13, 80)) ELSE trim(substring(b.line, 7, 80)) END AS description,
    CAST(try_strptime(CASE WHEN b.rec IN ('3231', '3361', '3281') THEN trim(substring(b.line, 255, 8))
         WHEN b.rec = '3320' THEN trim(substring(b.line, 93, 8)) ELSE trim(substring(b.line, 87, 8)) END, '%d%m%Y') AS DATE)
      AS start_date,
    CAST(try_strptime(CASE WHEN b.rec IN ('3231', '3361', '3281') THEN trim(substring(b.line, 255, 8))
         WHEN b.rec = '3320' THEN trim(substring(b.line, 101, 8)) WHEN b.rec = '3210' THEN trim(substring(b.line, 95, 8))
         ELSE trim(substring(b.line, 87, 8)) END, '%d%m%Y') AS DATE) AS end_date,
    CASE WHEN b.rec IN ('3231', '3361', '3281') THEN 1 WHEN b.rec = '3210' THEN TRY_CAST(trim(substring(b.line, 127, 6)) AS BIGINT)
         WHEN b.rec = '3270' THEN TRY_CAST(trim(substring(b.line, 119, 6)) AS BIGINT) END AS quantity,
    TRY_CAST(CASE WHEN b.rec IN ('3231', '3361', '3281') THEN trim(substring(b.line, 269, 18))
         WHEN b.rec = '3210' THEN trim(substring(b.line, 133, 19)) WHEN b.rec = '3320' THEN trim(substring(b.line, 115, 18))
         ELSE trim(substring(b.line, 125, 18)) END AS DECIMAL(18,2)) AS amount
  FROM if_blk b LEFT JOIN if_cm m ON m.source_code = b.internal_ref
  WHERE b.rec IN ('3210', '3231', '3320', '3361', '3270', '3281')
)
