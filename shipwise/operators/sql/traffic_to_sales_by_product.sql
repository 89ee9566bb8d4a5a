-- Page visits against items and units sold per product name.
WITH v AS (SELECT product_name, COUNT(*) AS visits FROM stg_web_traffic
           WHERE product_name IS NOT NULL GROUP BY product_name),
     s AS (SELECT product_name, COUNT(*) AS items, SUM(order_item_quantity) AS units
           FROM raw_orders WHERE product_name IS NOT NULL GROUP BY product_name)
SELECT COALESCE(v.product_name, s.product_name) AS product_name,
       CAST(COALESCE(v.visits, 0) AS BIGINT) AS visits,
       CAST(COALESCE(s.items, 0) AS BIGINT) AS items,
       CAST(COALESCE(s.units, 0) AS BIGINT) AS units,
       CAST(COALESCE(v.visits, 0) AS DOUBLE) / NULLIF(COALESCE(s.units, 0), 0) AS visits_per_unit
FROM v FULL OUTER JOIN s ON v.product_name = s.product_name
