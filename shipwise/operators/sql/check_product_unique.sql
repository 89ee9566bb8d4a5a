-- Product ids with more than one attribute tuple.
SELECT product_card_id, COUNT(*) AS rows FROM stg_products
WHERE product_card_id IS NOT NULL GROUP BY product_card_id HAVING COUNT(*) > 1
