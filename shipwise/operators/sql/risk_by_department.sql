-- Late percentage, volume and benefit at risk by department.
SELECT department_name,
       CAST(SUM(COALESCE(total_late, 0)) AS DOUBLE) / NULLIF(SUM(total_orders), 0) * 100 AS late_pct,
       CAST(SUM(total_orders) AS BIGINT) AS total,
       COALESCE(SUM(benefit_at_risk), 0) AS benefit_at_risk
FROM sliced_risk WHERE department_name IS NOT NULL GROUP BY department_name
ORDER BY benefit_at_risk DESC, department_name
