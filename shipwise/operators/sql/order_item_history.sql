-- Each order item's states over its own sources, as runs with validity dates.
WITH raw AS (
    SELECT order_item_id, order_status, delivery_status, shipping_date, days_for_shipping_real,
           late_delivery_risk, benefit_per_order, NULL AS snapshot_date
    FROM order_lines
    UNION ALL
    SELECT order_item_id, order_status, delivery_status, shipping_date, days_for_shipping_real,
           late_delivery_risk, benefit_per_order, snapshot_date
    FROM order_updates
), states AS (
    SELECT DISTINCT order_item_id,
           CASE WHEN regexp_full_match(order_status, '[\s\x{0B}\x{85}\p{Z}]*') THEN NULL ELSE order_status END AS order_status,
           CASE WHEN regexp_full_match(delivery_status, '[\s\x{0B}\x{85}\p{Z}]*') THEN NULL ELSE delivery_status END AS delivery_status,
           CASE WHEN regexp_full_match(shipping_date, '[\s\x{0B}\x{85}\p{Z}]*') THEN NULL
                ELSE strptime(shipping_date, '%m/%d/%Y %H:%M') END AS shipping_date,
           days_for_shipping_real, late_delivery_risk, benefit_per_order, snapshot_date
    FROM raw
), sources AS (
    SELECT order_item_id, snapshot_date,
           ROW_NUMBER() OVER by_date AS source,
           LEAD(snapshot_date) OVER by_date AS next_date
    FROM (SELECT DISTINCT order_item_id, snapshot_date FROM states)
    WINDOW by_date AS (PARTITION BY order_item_id ORDER BY snapshot_date NULLS FIRST)
), runs AS (
    SELECT s.*, o.source, o.next_date, o.source - ROW_NUMBER() OVER (
        PARTITION BY s.order_item_id, order_status, delivery_status, shipping_date,
                     days_for_shipping_real, late_delivery_risk, benefit_per_order
        ORDER BY o.source) AS run
    FROM states s JOIN sources o
      ON s.order_item_id = o.order_item_id AND s.snapshot_date IS NOT DISTINCT FROM o.snapshot_date
)
SELECT order_item_id, order_status, delivery_status, shipping_date, days_for_shipping_real,
       late_delivery_risk, benefit_per_order,
       CASE WHEN bool_or(snapshot_date IS NULL) THEN NULL ELSE MIN(snapshot_date) END AS valid_from,
       CASE WHEN bool_or(next_date IS NULL) THEN NULL ELSE MAX(next_date) END AS valid_to
FROM runs
GROUP BY order_item_id, order_status, delivery_status, shipping_date, days_for_shipping_real,
         late_delivery_risk, benefit_per_order, run
