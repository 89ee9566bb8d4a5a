-- The twenty most visited products.
SELECT product_name, CAST(SUM(total_visits) AS BIGINT) AS visits,
       CAST(SUM(unique_visitors) AS BIGINT) AS "unique"
FROM rpt_web_traffic WHERE product_name IS NOT NULL GROUP BY product_name
ORDER BY visits DESC, product_name LIMIT 20
