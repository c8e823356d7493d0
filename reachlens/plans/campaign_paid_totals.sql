-- Paid totals per campaign over the current paid facts.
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
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY date, ad_id ORDER BY exported_at DESC, export_file DESC, row_pos DESC) AS rn
    FROM facts WHERE date IS NOT NULL) WHERE rn = 1
)
SELECT campaign, count(DISTINCT ad_id) AS ads, count(DISTINCT creator_name) AS creators,
       CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
       coalesce(sum(conversion_value), 0) AS conversion_value, coalesce(sum(spend), 0) AS spend,
       CASE WHEN coalesce(sum(spend), 0) <> 0 THEN coalesce(sum(conversion_value), 0) / coalesce(sum(spend), 0) END AS roas
FROM latest GROUP BY campaign
