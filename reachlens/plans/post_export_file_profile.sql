-- Per export file: lines, posts, repeated posts, owned lines, blank usernames, absent views, bad times.
SELECT export_file, count(*) AS lines,
       count(DISTINCT CASE WHEN permalink <> '' THEN permalink END) AS posts,
       count(*) FILTER (WHERE permalink IS NOT NULL AND permalink <> '')
         - count(DISTINCT CASE WHEN permalink <> '' THEN (permalink, post_id) END) AS repeated,
       count(*) FILTER (WHERE account_username IN (SELECT username FROM owned_accounts)) AS owned,
       count(*) FILTER (WHERE account_username IS NULL OR trim(account_username) = '') AS null_username,
       bool_and(views IS NULL) AS no_views,
       count(*) FILTER (WHERE publish_time IS NOT NULL AND try_strptime(publish_time, '%m/%d/%Y %H:%M') IS NULL) AS bad_time
FROM post_export GROUP BY export_file
