-- Ad-days whose figures differ between the workbooks reporting them.
WITH a AS (
  SELECT *, CASE WHEN regexp_matches(day, '^\d{4}-\d{2}-\d{2}( 00:00:00)?$')
                 THEN CAST(try_strptime(substr(day, 1, 10), '%Y-%m-%d') AS DATE) END AS date
  FROM ad_report
),
per_book AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY date, ad_id, export_file ORDER BY row_pos DESC) AS rn
    FROM a WHERE date IS NOT NULL) WHERE rn = 1
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date, ad_id ORDER BY exported_at, export_file) AS first_rn,
            row_number() OVER (PARTITION BY date, ad_id ORDER BY exported_at DESC, export_file DESC) AS last_rn
  FROM per_book
),
g AS (
  SELECT date, ad_id, count(*) AS workbooks,
         count(DISTINCT (reach, purchases, purchases_conversion_value, amount_spent_gbp)) AS versions
  FROM per_book GROUP BY date, ad_id
)
SELECT g.date, g.ad_id, g.workbooks,
       f.amount_spent_gbp AS first_spend, l.amount_spent_gbp AS last_spend,
       f.purchases_conversion_value AS first_value, l.purchases_conversion_value AS last_value,
       f.purchases AS first_purchases, l.purchases AS last_purchases
FROM g
JOIN ranked f ON f.date = g.date AND f.ad_id = g.ad_id AND f.first_rn = 1
JOIN ranked l ON l.date = g.date AND l.ad_id = g.ad_id AND l.last_rn = 1
WHERE g.workbooks >= 2 AND g.versions >= 2
