-- Creator usernames of the chosen export missing from the creator directory.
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
  SELECT trim(coalesce(account_username, '')) AS username, account_name FROM post_export
  WHERE export_file = (SELECT path FROM chosen)
    AND (account_username IS NULL OR account_username NOT IN (SELECT username FROM owned_accounts))
)
SELECT username, count(*) AS lines,
       coalesce(list_sort(list_distinct(list(account_name) FILTER (WHERE account_name IS NOT NULL AND trim(account_name) <> ''))), []) AS account_names
FROM l WHERE username <> '' AND username NOT IN (SELECT username FROM creator_directory)
GROUP BY username
