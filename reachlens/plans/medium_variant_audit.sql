-- Medium spellings equal to 'influencer' after trimming spaces/tabs and lower-casing.
WITH e AS (
  SELECT list_filter(event_params, lambda p: p.key = 'medium')[1].value.string_value AS medium, event_name
  FROM web_events
)
SELECT medium, medium = 'influencer' AS kept, count(*) AS events,
       count(*) FILTER (WHERE event_name = 'session_start') AS session_starts,
       count(*) FILTER (WHERE event_name = 'purchase') AS purchases
FROM e WHERE lower(trim(medium, E' \t')) = 'influencer'
GROUP BY medium
