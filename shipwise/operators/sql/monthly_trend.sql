-- Monthly late percentage, volume and sales.
SELECT order_month,
       CAST(SUM(COALESCE(total_late, 0)) AS DOUBLE) / NULLIF(SUM(total_orders), 0) * 100 AS late_pct,
       CAST(SUM(total_orders) AS BIGINT) AS total,
       COALESCE(SUM(total_sales), 0) AS sales
FROM sliced_kpis WHERE order_month IS NOT NULL GROUP BY order_month ORDER BY order_month
