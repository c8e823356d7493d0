-- Paid-roster usernames without a directory entry or without posts in the chosen export.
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
posts AS (
  SELECT trim(coalesce(account_username, '')) AS u, count(*) AS n FROM post_export
  WHERE export_file = (SELECT path FROM chosen) GROUP BY ALL
),
r AS (
  SELECT p.username, p.username IN (SELECT username FROM creator_directory) AS in_directory,
         CAST(coalesce(posts.n, 0) AS BIGINT) AS posts
  FROM paid_roster p LEFT JOIN posts ON posts.u = p.username
)
SELECT * FROM r WHERE NOT in_directory OR posts = 0
