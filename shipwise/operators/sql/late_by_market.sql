-- Late percentage and volume by market (late items over summed order counts).
SELECT market,
       CAST(SUM(COALESCE(total_late, 0)) AS DOUBLE) / NULLIF(SUM(total_orders), 0) * 100 AS late_pct,
       CAST(SUM(total_orders) AS BIGINT) AS total
FROM sliced_kpis WHERE market IS NOT NULL GROUP BY market
