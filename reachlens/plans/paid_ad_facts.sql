-- Paid fact row per ad-report line: creator from the cleaned ad name or its alias.
WITH a AS (
  SELECT *, trim(replace(trim(replace(replace(replace(ad_name, 'c3_influencer_', ''), ' – Copy', ''), '_PA', '')), '_', ' ')) AS cleaned,
         CASE WHEN regexp_matches(day, '^\d{4}-\d{2}-\d{2}( 00:00:00)?$')
              THEN CAST(try_strptime(substr(day, 1, 10), '%Y-%m-%d') AS DATE) END AS parsed_day
  FROM ad_report
),
facts AS (
  SELECT a.export_file, a.row_pos, a.exported_at, a.ad_id, a.parsed_day AS date,
         coalesce(al.creator_name, a.cleaned) AS creator_name, a.campaign_name AS campaign, a.ad_name,
         a.reach, a.clicks_all AS clicks, coalesce(a.purchases, 0) AS purchases,
         coalesce(a.purchases_conversion_value, 0) AS conversion_value, a.amount_spent_gbp AS spend
  FROM a LEFT JOIN ad_aliases al ON al.alias = a.cleaned
)
SELECT export_file, row_pos, date, creator_name, campaign, ad_name, reach, clicks, purchases, conversion_value, spend
FROM facts
