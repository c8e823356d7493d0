-- Sessions per landing source and campaign, and how many reached each shop funnel step.
WITH ev AS (
  SELECT user_pseudo_id, stream_id, event_name, event_timestamp AS ts,
         len(list_filter(event_params, lambda p: p.key = 'campaign')) > 0 AS tagged,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         list_filter(event_params, lambda p: p.key = 'campaign')[1].value.string_value AS campaign,
         list_filter(event_params, lambda p: p.key = 'medium')[1].value.string_value AS medium,
         list_filter(event_params, lambda p: p.key = 'source')[1].value.string_value AS source,
         CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS date
  FROM web_events
  WHERE shard >= '20260101' AND user_pseudo_id IS NOT NULL
),
s AS (SELECT * FROM ev WHERE sid IS NOT NULL),
landing AS (
  SELECT * FROM (
    SELECT user_pseudo_id, stream_id, sid, campaign, medium, source,
           row_number() OVER (PARTITION BY user_pseudo_id, stream_id, sid
                              ORDER BY ts, campaign NULLS FIRST, medium NULLS FIRST, source NULLS FIRST,
                                       date NULLS FIRST) AS rn
    FROM s WHERE tagged) WHERE rn = 1
),
steps AS (
  SELECT user_pseudo_id, stream_id, sid,
         max(CASE WHEN event_name = 'view_item' THEN 1 ELSE 0 END) AS view_item,
         max(CASE WHEN event_name = 'add_to_cart' THEN 1 ELSE 0 END) AS add_to_cart,
         max(CASE WHEN event_name = 'begin_checkout' THEN 1 ELSE 0 END) AS begin_checkout,
         max(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END) AS purchase
  FROM s GROUP BY ALL
)
SELECT l.source AS creator, l.campaign, count(*) AS sessions,
       CAST(sum(st.view_item) AS BIGINT) AS viewed_item, CAST(sum(st.add_to_cart) AS BIGINT) AS added_to_cart,
       CAST(sum(st.begin_checkout) AS BIGINT) AS began_checkout, CAST(sum(st.purchase) AS BIGINT) AS purchased,
       sum(st.purchase) / count(*) AS conversion
FROM landing l JOIN steps st
  ON l.user_pseudo_id = st.user_pseudo_id AND l.stream_id = st.stream_id AND l.sid = st.sid
WHERE l.medium = 'influencer'
GROUP BY ALL
