WITH cfg AS (
  SELECT DISTINCT group_id, upper(trim(product)) AS product, upper(trim(source_group_id)) AS g,
         c.report_type AS report_type, lower(trim(c.ref_type)) AS rt, c.column_no AS column_no, c.sort_no AS sort_no
  FROM (SELECT group_id, product, source_group_id, unnest(local_data_columns) AS c FROM billing_runs)),
it AS (SELECT *, trim(item) AS t FROM local_data_items WHERE item IS NOT NULL AND length(trim(item)) > 0),
j AS (
  SELECT cfg.group_id, cfg.product, cfg.report_type, it.account_no, it.number, cfg.column_no, cfg.sort_no, it.t,
         it.updated_at, it.item_id
  FROM it JOIN cfg ON cfg.g = upper(trim(it.source_group_id)) AND cfg.rt = lower(trim(it.ref_type))),
w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY group_id, product, report_type, account_no, number, column_no
                                               ORDER BY updated_at DESC, item_id DESC) AS rn FROM j) WHERE rn = 1)
SELECT group_id, product, report_type, account_no, number,
  max(t) FILTER (WHERE column_no = 1) AS item_1, max(t) FILTER (WHERE column_no = 2) AS item_2,
  max(t) FILTER (WHERE column_no = 3) AS item_3, max(t) FILTER (WHERE column_no = 4) AS item_4,
  max(t) FILTER (WHERE column_no = 5) AS item_5,
  max(CASE WHEN column_no = 1 AND sort_no <> 0 THEN t END) AS sort_item_1,
  max(CASE WHEN column_no = 2 AND sort_no <> 0 THEN t END) AS sort_item_2,
  max(CASE WHEN column_no = 3 AND sort_no <> 0 THEN t END) AS sort_item_3
FROM w GROUP BY ALL HAVING max(t) FILTER (WHERE column_no = 1) IS NOT NULL
