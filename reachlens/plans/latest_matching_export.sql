-- The post export a refresh reads.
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
)
SELECT path, modified FROM chosen
