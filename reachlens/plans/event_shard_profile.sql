-- Per shard: rows, late rows, NULL-visitor rows and event-day range.
SELECT shard, starts_with(shard, 'intraday_') AS intraday, count(*) AS events,
       count(*) FILTER (WHERE CAST(try_strptime(event_date, '%Y%m%d') AS DATE)
                            < CAST(try_strptime(replace(shard, 'intraday_', ''), '%Y%m%d') AS DATE)) AS late_events,
       count(*) FILTER (WHERE user_pseudo_id IS NULL) AS null_user_events,
       min(CAST(try_strptime(event_date, '%Y%m%d') AS DATE)) AS first_event_date,
       max(CAST(try_strptime(event_date, '%Y%m%d') AS DATE)) AS last_event_date
FROM web_events GROUP BY shard
