-- Values outside the accepted lists, with row counts.
SELECT model, column_name, value, COUNT(*) AS rows FROM (
    SELECT 'stg_orders' AS model, 'late_delivery_risk' AS column_name,
           CAST(late_delivery_risk AS VARCHAR) AS value
    FROM stg_orders WHERE late_delivery_risk NOT IN (0, 1)
    UNION ALL
    SELECT 'stg_orders', 'shipping_mode', shipping_mode FROM stg_orders
    WHERE shipping_mode NOT IN ('Standard Class', 'First Class', 'Second Class', 'Same Day')
    UNION ALL
    SELECT 'stg_orders', 'delivery_status', delivery_status FROM stg_orders
    WHERE delivery_status NOT IN ('Late delivery', 'Advance shipping', 'Shipping on time',
                                  'Shipping canceled')
    UNION ALL
    SELECT 'stg_orders', 'market', market FROM stg_orders
    WHERE market NOT IN ('LATAM', 'Europe', 'Pacific Asia', 'USCA', 'Africa')
    UNION ALL
    SELECT 'stg_customers', 'customer_segment', customer_segment FROM stg_customers
    WHERE customer_segment NOT IN ('Consumer', 'Corporate', 'Home Office')
)
GROUP BY model, column_name, value
