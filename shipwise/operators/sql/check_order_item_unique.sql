-- Order item ids held by more than one staged row.
SELECT order_item_id, COUNT(*) AS rows FROM stg_orders
WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING COUNT(*) > 1
