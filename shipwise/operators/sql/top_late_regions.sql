-- The fifteen regions with the highest late percentage.
SELECT order_region,
       CAST(SUM(COALESCE(total_late, 0)) AS DOUBLE) / NULLIF(SUM(total_orders), 0) * 100 AS late_pct,
       CAST(SUM(total_orders) AS BIGINT) AS total,
       COALESCE(SUM(total_benefit), 0) AS total_benefit
FROM sliced_kpis WHERE order_region IS NOT NULL GROUP BY order_region
ORDER BY late_pct DESC NULLS LAST, order_region ASC LIMIT 15
