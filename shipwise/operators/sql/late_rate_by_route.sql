-- Weekly late-delivery rate per route and its change from the route's previous week.
WITH weekly AS (
    SELECT market, order_region, shipping_mode,
           CAST(date_trunc('week', order_date) AS DATE) AS week_start,
           COUNT(*) AS items,
           COUNT(CASE WHEN late_delivery_risk = 1 THEN 1 END) AS late_items
    FROM fct_orders WHERE order_date IS NOT NULL
    GROUP BY ALL
), rated AS (
    SELECT *, CAST(sign(late_items) * ((20000 * abs(late_items) + items) // NULLIF(2 * items, 0))
                   AS DOUBLE) / 100 AS late_rate_pct
    FROM weekly
)
SELECT *, late_rate_pct - LAG(late_rate_pct) OVER (
           PARTITION BY market, order_region, shipping_mode ORDER BY week_start) AS change_pct_points
FROM rated
