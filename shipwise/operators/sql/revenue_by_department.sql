-- Sales and order volume by department.
SELECT department_name, COALESCE(SUM(total_sales), 0) AS sales,
       CAST(SUM(total_orders) AS BIGINT) AS orders
FROM sliced_revenue WHERE department_name IS NOT NULL GROUP BY department_name
ORDER BY sales DESC, department_name
