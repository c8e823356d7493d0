-- Rows per event day by days between the event day and its shard's day.
WITH e AS (
  SELECT CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS event_date,
         CAST(date_diff('day', CAST(try_strptime(event_date, '%Y%m%d') AS DATE),
                        CAST(try_strptime(replace(shard, 'intraday_', ''), '%Y%m%d') AS DATE)) AS INTEGER) AS delay,
         event_name, shard
  FROM web_events
)
SELECT event_date, delay, count(*) AS events,
       count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
       count(*) FILTER (WHERE starts_with(shard, 'intraday_')) AS intraday
FROM e GROUP BY ALL
