-- Usability of the encoded candidates: NULL rows, distinct non-NULL values, kept.
WITH c AS (SELECT * FROM candidate_features),
s AS (
    SELECT 'shipping_mode' AS feature, 0 AS null_rows, COUNT(DISTINCT COALESCE(shipping_mode, 'None')) AS distinct_values FROM c
    UNION ALL SELECT 'market', 0, COUNT(DISTINCT COALESCE(market, 'None')) FROM c
    UNION ALL SELECT 'order_region', 0, COUNT(DISTINCT COALESCE(order_region, 'None')) FROM c
    UNION ALL SELECT 'order_country', 0, COUNT(DISTINCT COALESCE(order_country, 'None')) FROM c
    UNION ALL SELECT 'order_state', 0, COUNT(DISTINCT COALESCE(order_state, 'None')) FROM c
    UNION ALL SELECT 'customer_segment', 0, COUNT(DISTINCT COALESCE(customer_segment, 'None')) FROM c
    UNION ALL SELECT 'customer_country', 0, COUNT(DISTINCT COALESCE(customer_country, 'None')) FROM c
    UNION ALL SELECT 'department_name', 0, COUNT(DISTINCT COALESCE(department_name, 'None')) FROM c
    UNION ALL SELECT 'product_category_id', 0, COUNT(DISTINCT COALESCE(CAST(product_category_id AS VARCHAR), 'None')) FROM c
    UNION ALL SELECT 'payment_type', 0, COUNT(DISTINCT COALESCE(payment_type, 'None')) FROM c
    UNION ALL SELECT 'days_for_shipment_scheduled', COUNT(*) - COUNT(days_for_shipment_scheduled), COUNT(DISTINCT days_for_shipment_scheduled) FROM c
    UNION ALL SELECT 'order_item_quantity', COUNT(*) - COUNT(order_item_quantity), COUNT(DISTINCT order_item_quantity) FROM c
    UNION ALL SELECT 'order_item_discount_rate', COUNT(*) - COUNT(order_item_discount_rate), COUNT(DISTINCT order_item_discount_rate) FROM c
    UNION ALL SELECT 'order_item_product_price', COUNT(*) - COUNT(order_item_product_price), COUNT(DISTINCT order_item_product_price) FROM c
    UNION ALL SELECT 'order_item_profit_ratio', COUNT(*) - COUNT(order_item_profit_ratio), COUNT(DISTINCT order_item_profit_ratio) FROM c
    UNION ALL SELECT 'sales', COUNT(*) - COUNT(sales), COUNT(DISTINCT sales) FROM c
    UNION ALL SELECT 'order_item_total', COUNT(*) - COUNT(order_item_total), COUNT(DISTINCT order_item_total) FROM c
    UNION ALL SELECT 'order_day_of_week', COUNT(*) - COUNT(order_day_of_week), COUNT(DISTINCT order_day_of_week) FROM c
    UNION ALL SELECT 'order_month', COUNT(*) - COUNT(order_month), COUNT(DISTINCT order_month) FROM c
)
SELECT feature, CAST(null_rows AS BIGINT) AS null_rows, CAST(distinct_values AS BIGINT) AS distinct_values,
       null_rows = 0 AND distinct_values > 1 AS kept
FROM s
