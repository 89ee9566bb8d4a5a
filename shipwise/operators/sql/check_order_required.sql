-- NULL counts of the order columns staging requires.
SELECT column_name, null_rows FROM (
    SELECT 'order_item_id' AS column_name, COUNT(*) - COUNT(order_item_id) AS null_rows FROM stg_orders
    UNION ALL SELECT 'order_id', COUNT(*) - COUNT(order_id) FROM stg_orders
    UNION ALL SELECT 'customer_id', COUNT(*) - COUNT(customer_id) FROM stg_orders
    UNION ALL SELECT 'late_delivery_risk', COUNT(*) - COUNT(late_delivery_risk) FROM stg_orders
    UNION ALL SELECT 'shipping_mode', COUNT(*) - COUNT(shipping_mode) FROM stg_orders
    UNION ALL SELECT 'delivery_status', COUNT(*) - COUNT(delivery_status) FROM stg_orders
    UNION ALL SELECT 'market', COUNT(*) - COUNT(market) FROM stg_orders
    UNION ALL SELECT 'order_date', COUNT(*) - COUNT(order_date) FROM stg_orders
    UNION ALL SELECT 'shipping_date', COUNT(*) - COUNT(shipping_date) FROM stg_orders
    UNION ALL SELECT 'days_for_shipping_real', COUNT(*) - COUNT(days_for_shipping_real) FROM stg_orders
    UNION ALL SELECT 'sales', COUNT(*) - COUNT(sales) FROM stg_orders
)
