-- Number of non-empty carried tags.
WITH t AS (
  SELECT permalink, arg_max(coalesce(product, ''), id) AS product FROM post_snapshot
  WHERE permalink IS NOT NULL AND permalink <> '' GROUP BY permalink
)
SELECT count(*) FILTER (WHERE product <> '') AS preserved_tags FROM t
