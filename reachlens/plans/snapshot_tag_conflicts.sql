-- Permalinks of the previous snapshot recorded with different tags.
WITH k AS (SELECT *, coalesce(product, '') AS tag FROM post_snapshot WHERE permalink IS NOT NULL AND permalink <> ''),
g AS (
  SELECT permalink, count(*) AS records, list_sort(list_distinct(list(tag))) AS tags, max(id) AS top_id FROM k
  GROUP BY permalink
)
SELECT g.permalink, g.records, g.tags, g.top_id,
       (SELECT count(*) FROM k WHERE k.permalink = g.permalink AND k.id = g.top_id) > 1 AS id_tie
FROM g WHERE len(g.tags) > 1
