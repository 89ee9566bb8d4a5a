-- Change of the late rate from month to month, split into mix and rate effects per value.
WITH cells AS (
    SELECT order_month, dimension, value, COUNT(*) AS n,
           COUNT(CASE WHEN late_delivery_risk = 1 THEN 1 END) AS late
    FROM (
        SELECT order_month, late_delivery_risk, 'shipping_mode' AS dimension, shipping_mode AS value FROM fct_orders
        UNION ALL SELECT order_month, late_delivery_risk, 'market', market FROM fct_orders
        UNION ALL SELECT order_month, late_delivery_risk, 'order_region', order_region FROM fct_orders
        UNION ALL SELECT order_month, late_delivery_risk, 'customer_segment', customer_segment FROM fct_orders
        UNION ALL SELECT order_month, late_delivery_risk, 'department_name', department_name FROM fct_orders
    ) WHERE order_month IS NOT NULL AND late_delivery_risk IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT order_month, SUM(n) AS n, 100.0 * SUM(late) / SUM(n) AS rate
    FROM cells WHERE dimension = 'market' GROUP BY order_month
), paired AS (
    SELECT c.order_month, c.rate AS now, p.rate AS before, c.n AS all1, p.n AS all0,
           p.order_month AS previous
    FROM months c JOIN months p ON p.order_month = c.order_month - INTERVAL 1 MONTH
), found AS (
    SELECT DISTINCT m.order_month, m.previous, v.dimension, v.value, now, before, all1, all0
    FROM paired m JOIN cells v ON v.order_month IN (m.order_month, m.previous)
), shares AS (
    SELECT f.order_month, f.dimension, f.value, now, before,
           COALESCE(p.n, 0)::DOUBLE / all0 AS s0, COALESCE(c.n, 0)::DOUBLE / all1 AS s1,
           COALESCE(100.0 * p.late / p.n, 100.0 * c.late / c.n) AS r0,
           COALESCE(100.0 * c.late / c.n, 100.0 * p.late / p.n) AS r1
    FROM found f
    LEFT JOIN cells c ON c.order_month = f.order_month AND c.dimension = f.dimension
         AND c.value IS NOT DISTINCT FROM f.value
    LEFT JOIN cells p ON p.order_month = f.previous AND p.dimension = f.dimension
         AND p.value IS NOT DISTINCT FROM f.value
)
SELECT order_month, dimension, value,
       ROUND((s1 - s0) * ((r0 + r1) / 2 - (before + now) / 2), 6) AS mix_effect,
       ROUND((s0 + s1) / 2 * (r1 - r0), 6) AS rate_effect,
       ROUND(now - before, 6) AS rate_change
FROM shares
