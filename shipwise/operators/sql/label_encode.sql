-- Integer codes of the five categorical training features, in code-point order of their text.
WITH vals AS (
    SELECT DISTINCT 'shipping_mode' AS column_name, COALESCE(shipping_mode, 'None') AS value
    FROM training_features
    UNION SELECT DISTINCT 'market', COALESCE(market, 'None') FROM training_features
    UNION SELECT DISTINCT 'order_region', COALESCE(order_region, 'None') FROM training_features
    UNION SELECT DISTINCT 'customer_segment', COALESCE(customer_segment, 'None') FROM training_features
    UNION SELECT DISTINCT 'department_name', COALESCE(department_name, 'None') FROM training_features
)
SELECT column_name, value,
       CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY value COLLATE "binary") - 1
            AS INTEGER) AS code
FROM vals
