-- Same-week .csv and .xlsx post exports compared line by line (multisets).
WITH t AS (
  SELECT regexp_replace(export_file, '\.(csv|xlsx)$', '') AS stem,
         CASE WHEN ends_with(export_file, '.csv') THEN 'csv' ELSE 'xlsx' END AS side,
         * EXCLUDE (export_file, row_pos)
  FROM post_export WHERE ends_with(export_file, '.csv') OR ends_with(export_file, '.xlsx')
),
stems AS (SELECT stem FROM t GROUP BY stem HAVING count(DISTINCT side) = 2),
c AS (
  SELECT stem, post_id, account_id, account_username, account_name, description, duration_sec, publish_time,
         permalink, post_type, data_comment, date_label, views, reach, likes, shares, follows, comments, saves,
         count(*) FILTER (WHERE side = 'csv') AS nc, count(*) FILTER (WHERE side = 'xlsx') AS nx
  FROM t WHERE stem IN (SELECT stem FROM stems) GROUP BY ALL
),
s AS (
  SELECT stem, CAST(sum(greatest(nc - nx, 0)) AS BIGINT) AS only_csv, CAST(sum(greatest(nx - nc, 0)) AS BIGINT) AS only_xlsx
  FROM c GROUP BY stem
)
SELECT s.stem || '.csv' AS csv_path, s.stem || '.xlsx' AS xlsx_path, only_csv, only_xlsx,
       only_csv = 0 AND only_xlsx = 0 AS same, coalesce(fc.modified = fx.modified, false) AS same_time
FROM s LEFT JOIN export_files fc ON fc.path = s.stem || '.csv' LEFT JOIN export_files fx ON fx.path = s.stem || '.xlsx'
