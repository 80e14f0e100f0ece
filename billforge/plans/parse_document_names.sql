WITH a AS (
  SELECT attachment_id, name, lower(name) AS ln,
         list_transform(string_split(regexp_replace(name, '\.[^.]*$', ''), '_'), lambda p: nullif(p, '')) AS ps
  FROM attachments),
b AS (SELECT *, ends_with(ln, '.pdf') AS pdf, ends_with(ln, '.zip') AND starts_with(name, 'D') AS daily,
             ends_with(ln, '.zip') AND starts_with(name, 'M') AS monthly FROM a),
c AS (SELECT *, upper(trim(ps[4])[1]) || lower(trim(ps[4])[2:]) AS m4, upper(trim(ps[5])[1]) || lower(trim(ps[5])[2:]) AS m5 FROM b)
SELECT attachment_id,
  CASE WHEN pdf THEN 'invoice' WHEN daily THEN 'daily_cdr' WHEN monthly THEN 'monthly_cdr' ELSE 'invalid' END AS kind,
  CASE WHEN pdf THEN ps[1] WHEN monthly THEN ps[2] END AS invoice_no,
  CASE WHEN pdf THEN ps[2] WHEN daily OR monthly THEN ps[3] END AS account_no,
  CASE WHEN pdf THEN CAST(try_strptime('01 ' || m4 || ' ' || trim(ps[5]), '%d %B %Y') AS DATE)
       WHEN daily THEN CAST(try_strptime(ps[2], '%Y%m%d') AS DATE)
       WHEN monthly THEN CAST(try_strptime('01 ' || m5 || ' ' || trim(ps[6]), '%d %B %Y') AS DATE) END AS doc_date
FROM c
