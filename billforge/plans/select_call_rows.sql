-- uses: callrows
WITH x AS (SELECT 1)
SELECT workbook, row_no, "user", number, called, call_date, call_time, minutes, amount FROM calls
