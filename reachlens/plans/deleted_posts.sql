-- Permalinks of earlier exports missing from the newest valid export.
WITH chosen AS (
  SELECT path, modified FROM export_files
  WHERE len(string_split(path, '/')) = 2
    AND (ends_with(path, '.csv') OR ends_with(path, '.xlsx') OR ends_with(path, '.xls'))
    AND header IS NOT NULL
    AND list_contains(header, 'Account username') AND list_contains(header, 'Post type')
    AND list_contains(header, 'Publish time') AND list_contains(header, 'Likes') AND list_contains(header, 'Saves')
  ORDER BY modified DESC,
           CASE WHEN ends_with(path, '.csv') THEN 0 WHEN ends_with(path, '.xlsx') THEN 1 ELSE 2 END, path
  LIMIT 1
),
l AS (
  SELECT p.permalink, p.export_file, coalesce(trim(p.account_username), '') AS username, f.modified
  FROM post_export p LEFT JOIN export_files f ON f.path = p.export_file
  WHERE p.permalink IS NOT NULL AND p.permalink <> ''
),
newest AS (SELECT DISTINCT permalink FROM l WHERE export_file = (SELECT path FROM chosen))
SELECT permalink, max(modified) AS last_seen, arg_max(username, modified) AS username,
       count(DISTINCT modified) AS appearances
FROM l
WHERE modified < (SELECT max(modified) FROM l WHERE export_file = (SELECT path FROM chosen))
  AND permalink NOT IN (SELECT permalink FROM newest)
GROUP BY permalink
