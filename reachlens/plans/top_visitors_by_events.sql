-- The 20 visitors with most events, their share of all rows and stream count.
WITH u AS (
  SELECT user_pseudo_id, count(*) AS events, count(DISTINCT stream_id) AS streams
  FROM web_events WHERE user_pseudo_id IS NOT NULL GROUP BY user_pseudo_id
)
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_pseudo_id) AS INTEGER) AS rank, user_pseudo_id, events,
       events / (SELECT count(*) FROM web_events) AS share, streams
FROM u ORDER BY events DESC, user_pseudo_id LIMIT 20
