-- Per-creator totals of the new snapshot.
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
tags AS (
  SELECT permalink, arg_max(coalesce(product, ''), id) AS product FROM post_snapshot
  WHERE permalink IS NOT NULL AND permalink <> '' GROUP BY permalink
),
lines AS (
  SELECT l.*, coalesce(trim(l.account_username), '') AS u FROM post_export l
  WHERE l.export_file = (SELECT path FROM chosen)
    AND (l.account_username IS NULL OR l.account_username NOT IN (SELECT username FROM owned_accounts))
),
typed AS (
  SELECT l.*, CASE WHEN trim(l.reach) IS NULL OR trim(l.reach) = '' OR trim(l.reach) IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 0 ELSE CAST(trunc(TRY_CAST(trim(l.reach) AS DOUBLE)) AS BIGINT) END AS n_reach, CASE WHEN trim(l.views) IS NULL OR trim(l.views) = '' OR trim(l.views) IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 0 ELSE CAST(trunc(TRY_CAST(trim(l.views) AS DOUBLE)) AS BIGINT) END AS n_views, CASE WHEN trim(l.likes) IS NULL OR trim(l.likes) = '' OR trim(l.likes) IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 0 ELSE CAST(trunc(TRY_CAST(trim(l.likes) AS DOUBLE)) AS BIGINT) END AS n_likes,
         CASE WHEN trim(l.comments) IS NULL OR trim(l.comments) = '' OR trim(l.comments) IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 0 ELSE CAST(trunc(TRY_CAST(trim(l.comments) AS DOUBLE)) AS BIGINT) END AS n_comments, CASE WHEN trim(l.saves) IS NULL OR trim(l.saves) = '' OR trim(l.saves) IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 0 ELSE CAST(trunc(TRY_CAST(trim(l.saves) AS DOUBLE)) AS BIGINT) END AS n_saves,
         l.u IN (SELECT username FROM paid_roster) AS is_paid
  FROM lines l
),
facts AS (
  SELECT CAST(row_number() OVER (ORDER BY t.row_pos) AS BIGINT) AS id,
         coalesce(d.creator, CASE WHEN t.account_name IS NOT NULL AND trim(t.account_name) <> '' THEN t.account_name END, t.u) AS creator,
         'Instagram' AS platform,
         CASE WHEN t.u = '' THEN '' ELSE '@' || t.u END AS handle,
         CASE WHEN t.is_paid OR t.n_reach > 50000 THEN 'Macro'
              WHEN t.n_reach > 10000 OR t.n_likes + t.n_comments + t.n_saves > 300 THEN 'Mid' ELSE 'Micro' END AS tier,
         CAST(try_strptime(t.publish_time, '%m/%d/%Y %H:%M') AS DATE) AS date,
         CASE t.post_type WHEN 'IG reel' THEN 'Reel' WHEN 'IG carousel' THEN 'Carousel' WHEN 'IG image' THEN 'Static'
              WHEN 'IG story' THEN 'Story' ELSE coalesce(t.post_type, '') END AS content_type,
         coalesce(g.product, '') AS product,
         t.n_reach AS reach, t.n_views AS impressions, t.n_likes AS likes, t.n_comments AS comments, t.n_saves AS saves,
         substr(coalesce(t.description, ''), 1, 200) AS description,
         coalesce(t.permalink, '') AS permalink, NOT t.is_paid AS gifted, t.is_paid AS paid
  FROM typed t
  LEFT JOIN creator_directory d ON d.username = t.u
  LEFT JOIN tags g ON g.permalink = t.permalink
)
SELECT creator, count(*) AS posts, CAST(sum(reach) AS BIGINT) AS reach, CAST(sum(impressions) AS BIGINT) AS impressions,
       CAST(sum(likes) AS BIGINT) AS likes, CAST(sum(comments) AS BIGINT) AS comments, CAST(sum(saves) AS BIGINT) AS saves,
       bool_or(paid) AS paid,
       CASE max(CASE tier WHEN 'Macro' THEN 3 WHEN 'Mid' THEN 2 WHEN 'Micro' THEN 1 END)
            WHEN 3 THEN 'Macro' WHEN 2 THEN 'Mid' WHEN 1 THEN 'Micro' END AS top_tier,
       min(date) AS first_date, max(date) AS last_date
FROM facts GROUP BY creator
