-- Customers, items and late items per customer value tier.
SELECT customer_value_tier, customers, customer_ids, items, late,
       CAST(sign(late) * ((20000 * abs(late) + items) // NULLIF(2 * items, 0)) AS DOUBLE) / 100
           AS late_pct
FROM (
    SELECT customer_value_tier, COUNT(*) AS customers, COUNT(DISTINCT customer_id) AS customer_ids,
           CAST(COALESCE(SUM(total_order_items), 0) AS BIGINT) AS items,
           CAST(COALESCE(SUM(total_late_deliveries), 0) AS BIGINT) AS late
    FROM dim_customers GROUP BY customer_value_tier
)
