-- Late percentage, volume and benefit at risk by customer segment.
SELECT customer_segment,
       CAST(SUM(COALESCE(total_late, 0)) AS DOUBLE) / NULLIF(SUM(total_orders), 0) * 100 AS late_pct,
       CAST(SUM(total_orders) AS BIGINT) AS total,
       COALESCE(SUM(benefit_at_risk), 0) AS benefit_at_risk
FROM sliced_risk WHERE customer_segment IS NOT NULL GROUP BY customer_segment
