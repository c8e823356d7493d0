-- Spend, purchase value and ROAS per ad workbook.
SELECT export_file, count(*) AS "rows",
       coalesce(sum(amount_spent_gbp), 0) AS spend,
       coalesce(sum(purchases_conversion_value), 0) AS value,
       CASE WHEN coalesce(sum(amount_spent_gbp), 0) <> 0
            THEN coalesce(sum(purchases_conversion_value), 0) / coalesce(sum(amount_spent_gbp), 0) END AS roas
FROM ad_report GROUP BY export_file
