-- Pairs of data streams sharing visitors.
WITH us AS (
  SELECT user_pseudo_id, stream_id, count(*) AS n FROM web_events
  WHERE user_pseudo_id IS NOT NULL GROUP BY ALL
)
SELECT a.stream_id AS stream_a, b.stream_id AS stream_b, count(*) AS visitors, CAST(sum(a.n + b.n) AS BIGINT) AS events
FROM us a JOIN us b ON a.user_pseudo_id = b.user_pseudo_id AND a.stream_id < b.stream_id
GROUP BY ALL
