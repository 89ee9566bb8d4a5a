-- Items whose real shipping days fall outside 0 to 6.
SELECT order_item_id, order_id, days_for_shipping_real FROM stg_orders
WHERE days_for_shipping_real < 0 OR days_for_shipping_real > 6
