-- Parameter slot usage and repeated keys per (key, event name).
WITH e AS (SELECT row_number() OVER () AS rid, event_name, event_params FROM web_events),
x AS (SELECT rid, event_name, unnest(event_params) AS p FROM e),
k AS (SELECT rid, event_name, p.key AS key, count(*) AS n FROM x GROUP BY ALL)
SELECT s.key, s.event_name, s.params, s.string_slot, s.int_slot, s.float_slot, s.double_slot, s.empty,
       coalesce(r.repeated_events, 0) AS repeated_events
FROM (
  SELECT p.key AS key, event_name, count(*) AS params,
         count(*) FILTER (WHERE p.value.string_value IS NOT NULL) AS string_slot,
         count(*) FILTER (WHERE p.value.int_value IS NOT NULL) AS int_slot,
         count(*) FILTER (WHERE p.value.float_value IS NOT NULL) AS float_slot,
         count(*) FILTER (WHERE p.value.double_value IS NOT NULL) AS double_slot,
         count(*) FILTER (WHERE p.value.string_value IS NULL AND p.value.int_value IS NULL
                            AND p.value.float_value IS NULL AND p.value.double_value IS NULL) AS empty
  FROM x GROUP BY ALL) s
LEFT JOIN (SELECT key, event_name, count(*) FILTER (WHERE n > 1) AS repeated_events FROM k GROUP BY ALL) r
  ON s.key IS NOT DISTINCT FROM r.key AND s.event_name = r.event_name
