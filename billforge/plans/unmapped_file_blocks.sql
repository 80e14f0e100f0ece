-- uses: invoicefile
WITH b AS (
  SELECT file_path, block_line_no, max(account_no) AS account_no,
         count(*) FILTER (WHERE rec IN ('3210', '3231', '3320', '3361', '3270', '3281')) AS charge_lines
  FROM if_blk GROUP BY ALL)
SELECT file_path, block_line_no, account_no, charge_lines FROM b
WHERE account_no NOT IN (SELECT account_no FROM if_am WHERE account_no IS NOT NULL)
