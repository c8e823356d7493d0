-- Purchase transaction ids fired more than once.
WITH p AS (
  SELECT list_filter(event_params, lambda p: p.key = 'transaction_id')[1].value.string_value AS transaction_id,
         list_filter(event_params, lambda p: p.key = 'value')[1].value.double_value AS value,
         list_filter(event_params, lambda p: p.key = 'campaign')[1].value.string_value AS campaign,
         event_timestamp
  FROM web_events WHERE event_name = 'purchase'
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY event_timestamp) AS rn,
         count(*) OVER (PARTITION BY transaction_id) AS firings,
         sum(coalesce(value, 0)) OVER (PARTITION BY transaction_id) AS total,
         min(event_timestamp) OVER (PARTITION BY transaction_id) AS first_time,
         max(event_timestamp) OVER (PARTITION BY transaction_id) AS last_time
  FROM p WHERE transaction_id IS NOT NULL
)
SELECT transaction_id, firings, first_time, last_time, value, total - coalesce(value, 0) AS extra_value, campaign
FROM r WHERE rn = 1 AND firings >= 2
