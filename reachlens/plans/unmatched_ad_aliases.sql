-- Cleaned influencer ad names with no alias.
WITH a AS (
  SELECT *, trim(replace(trim(replace(replace(replace(ad_name, 'c3_influencer_', ''), ' – Copy', ''), '_PA', '')), '_', ' ')) AS cleaned_name,
         CASE WHEN regexp_matches(day, '^\d{4}-\d{2}-\d{2}( 00:00:00)?$')
              THEN CAST(try_strptime(substr(day, 1, 10), '%Y-%m-%d') AS DATE) END AS parsed_day
  FROM ad_report WHERE ad_name IS NOT NULL AND contains(ad_name, 'c3_influencer_')
)
SELECT cleaned_name, count(*) AS lines, count(DISTINCT ad_id) AS ads,
       coalesce(sum(amount_spent_gbp), 0) AS spend, min(parsed_day) AS first_day, max(parsed_day) AS last_day
FROM a WHERE cleaned_name NOT IN (SELECT alias FROM ad_aliases WHERE alias IS NOT NULL)
GROUP BY cleaned_name
