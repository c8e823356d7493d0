-- Tag each permalink keeps from the previous snapshot (record with the highest id).
SELECT permalink, arg_max(coalesce(product, ''), id) AS product FROM post_snapshot
WHERE permalink IS NOT NULL AND permalink <> '' GROUP BY permalink
