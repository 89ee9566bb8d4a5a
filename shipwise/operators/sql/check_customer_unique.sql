-- Customer ids with more than one attribute tuple.
SELECT customer_id, COUNT(*) AS rows FROM stg_customers
WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1
