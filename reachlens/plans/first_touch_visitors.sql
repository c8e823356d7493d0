-- Visitors first acquired through influencer media, per first-touch name.
WITH e AS (
  SELECT traffic_source.name AS first_touch_name, user_pseudo_id, event_name, event_timestamp,
         list_filter(event_params, lambda p: p.key = 'value')[1].value.double_value AS value
  FROM web_events
  WHERE user_pseudo_id IS NOT NULL AND lower(trim(traffic_source.medium)) = 'influencer'
)
SELECT first_touch_name, count(DISTINCT user_pseudo_id) AS visitors,
       count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
       coalesce(sum(CASE WHEN event_name = 'purchase' THEN coalesce(value, 0) END), 0) AS revenue,
       min(event_timestamp) AS first_seen
FROM e GROUP BY first_touch_name
