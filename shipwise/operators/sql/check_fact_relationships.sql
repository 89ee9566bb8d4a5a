-- Fact keys whose customer or product has no staged parent row.
SELECT 'customer_id' AS column_name, customer_id AS value, COUNT(*) AS rows
FROM fct_orders
WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'product_card_id', product_card_id, COUNT(*)
FROM fct_orders
WHERE product_card_id IS NOT NULL
  AND product_card_id NOT IN (SELECT product_card_id FROM stg_products
                              WHERE product_card_id IS NOT NULL)
GROUP BY product_card_id
