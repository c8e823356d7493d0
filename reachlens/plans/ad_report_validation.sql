-- Per-workbook line checks: NULL and bad days, days outside the range, negatives, repeats.
WITH a AS (
  SELECT *, regexp_matches(day, '^\d{4}-\d{2}-\d{2}( 00:00:00)?$')
            AND try_strptime(substr(day, 1, 10), '%Y-%m-%d') IS NOT NULL AS ok_day
  FROM ad_report
),
b AS (
  SELECT *, CASE WHEN ok_day THEN CAST(strptime(substr(day, 1, 10), '%Y-%m-%d') AS DATE) END AS d FROM a
),
dist AS (
  SELECT export_file, count(*) AS n FROM (
    SELECT DISTINCT export_file, exported_at, reporting_starts, reporting_ends, campaign_id, campaign_name, ad_set_id,
           ad_set_name, ad_id, ad_name, day, reach, impressions, clicks_all, purchases, purchases_conversion_value,
           amount_spent_gbp FROM ad_report) GROUP BY export_file
)
SELECT b.export_file, count(*) AS lines,
       count(*) FILTER (WHERE day IS NULL) AS null_day,
       count(*) FILTER (WHERE day IS NOT NULL AND NOT ok_day) AS bad_day,
       count(*) FILTER (WHERE d < CAST(try_strptime(reporting_starts, '%Y-%m-%d') AS DATE)
                           OR d > CAST(try_strptime(reporting_ends, '%Y-%m-%d') AS DATE)) AS out_of_range,
       count(*) FILTER (WHERE reach < 0 OR impressions < 0 OR clicks_all < 0 OR purchases < 0
                           OR purchases_conversion_value < 0 OR amount_spent_gbp < 0) AS negative,
       count(*) - max(dist.n) AS repeated
FROM b JOIN dist ON dist.export_file = b.export_file
GROUP BY b.export_file
