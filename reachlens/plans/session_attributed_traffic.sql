-- Sessions credited to their landing campaign, per landing day, source and campaign.
WITH ev AS (
  SELECT user_pseudo_id, stream_id, event_timestamp AS ts, event_name = 'purchase' AS buy,
         len(list_filter(event_params, lambda p: p.key = 'campaign')) > 0 AS tagged,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         list_filter(event_params, lambda p: p.key = 'campaign')[1].value.string_value AS campaign,
         list_filter(event_params, lambda p: p.key = 'medium')[1].value.string_value AS medium,
         list_filter(event_params, lambda p: p.key = 'source')[1].value.string_value AS source,
         CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS date,
         coalesce(list_filter(event_params, lambda p: p.key = 'value')[1].value.double_value, 0) AS value,
         list_filter(event_params, lambda p: p.key = 'transaction_id')[1].value.string_value AS tid
  FROM web_events
  WHERE shard >= '20260101' AND user_pseudo_id IS NOT NULL
),
s AS (SELECT * FROM ev WHERE sid IS NOT NULL),
landing AS (
  SELECT * FROM (
    SELECT user_pseudo_id, stream_id, sid, campaign, medium, source, date,
           row_number() OVER (PARTITION BY user_pseudo_id, stream_id, sid
                              ORDER BY ts, campaign NULLS FIRST, medium NULLS FIRST, source NULLS FIRST,
                                       date NULLS FIRST) AS rn
    FROM s WHERE tagged) WHERE rn = 1
),
firsts AS (
  SELECT user_pseudo_id, stream_id, sid, value FROM (
    SELECT *, row_number() OVER (PARTITION BY user_pseudo_id, stream_id, sid, tid ORDER BY ts, value) AS rn
    FROM s WHERE buy AND tid IS NOT NULL) WHERE rn = 1
),
sales AS (
  SELECT user_pseudo_id, stream_id, sid, count(*) AS n, sum(value) AS v FROM firsts GROUP BY ALL
  UNION ALL
  SELECT user_pseudo_id, stream_id, sid, count(*) AS n, sum(value) AS v FROM s WHERE buy AND tid IS NULL GROUP BY ALL
),
per_session AS (
  SELECT l.user_pseudo_id, l.stream_id, l.sid, l.date, l.source, l.campaign,
         coalesce(sum(x.n), 0) AS transactions, coalesce(sum(x.v), 0) AS revenue
  FROM landing l LEFT JOIN sales x
    ON l.user_pseudo_id = x.user_pseudo_id AND l.stream_id = x.stream_id AND l.sid = x.sid
  WHERE l.medium = 'influencer'
  GROUP BY ALL
)
SELECT date, source AS creator, campaign, count(*) AS sessions,
       count(*) FILTER (WHERE transactions > 0) AS purchasing_sessions,
       CAST(sum(transactions) AS BIGINT) AS transactions, sum(revenue) AS revenue
FROM per_session GROUP BY ALL
