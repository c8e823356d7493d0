-- Verdict per top-level export file: suffix, readable, post export, missing required columns.
WITH f AS (
  SELECT path, modified, header, string_split(path, '/')[-1] AS name FROM export_files
  WHERE len(string_split(path, '/')) = 2
),
s AS (
  SELECT *, CASE WHEN contains(name, '.') THEN lower(string_split(name, '.')[-1]) ELSE '' END AS suffix FROM f
),
r AS (
  SELECT *, header IS NOT NULL AND suffix IN ('csv', 'xlsx', 'xls') AS readable FROM s
)
SELECT path, modified, suffix, readable,
       readable AND len(list_filter(['Account username', 'Post type', 'Publish time', 'Likes', 'Saves'],
                                    lambda c: NOT list_contains(header, c))) = 0 AS is_post_export,
       CASE WHEN readable THEN list_filter(['Account username', 'Post type', 'Publish time', 'Likes', 'Saves'],
                                           lambda c: NOT list_contains(header, c))
            ELSE ['Account username', 'Post type', 'Publish time', 'Likes', 'Saves'] END AS missing
FROM r
