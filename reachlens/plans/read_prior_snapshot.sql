-- The previous snapshot typed for use.
SELECT id, creator, platform, handle, tier, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, content_type,
       coalesce(product, '') AS product, reach, impressions, likes, comments, saves, description,
       coalesce(permalink, '') AS permalink, gifted, paid
FROM post_snapshot
