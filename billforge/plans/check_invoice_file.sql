-- uses: invoicefile
WITH g AS (
  SELECT file_path, min(line_no) FILTER (WHERE err IS NOT NULL) AS error_line_no,
         arg_min(err, line_no) FILTER (WHERE err IS NOT NULL) AS err
  FROM if_e GROUP BY 1)
SELECT file_path, CASE WHEN error_line_no IS NULL THEN 'ACCEPTED' ELSE 'REJECTED' END AS status, error_line_no,
  CASE err WHEN 1 THEN 'no header' WHEN 2 THEN 'header repeated' WHEN 3 THEN 'bad block start'
           WHEN 4 THEN 'no trailer' END AS reason
FROM g
