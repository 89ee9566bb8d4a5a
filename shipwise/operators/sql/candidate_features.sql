-- Label and the nineteen candidate features of every labelled fact row.
WITH category AS (
    SELECT product_card_id, MIN(product_category_id) AS product_category_id
    FROM stg_products GROUP BY product_card_id
)
SELECT f.order_item_id, f.late_delivery_risk, f.shipping_mode, f.market, f.order_region,
       f.order_country, f.order_state, f.customer_segment, f.customer_country,
       f.department_name, c.product_category_id, f.payment_type,
       f.days_for_shipment_scheduled, f.order_item_quantity, f.order_item_discount_rate,
       f.order_item_product_price, f.order_item_profit_ratio, f.sales, f.order_item_total,
       f.order_day_of_week,
       CAST(year(f.order_month) * 12 + month(f.order_month) AS BIGINT) AS order_month
FROM fct_orders f LEFT JOIN category c ON f.product_card_id = c.product_card_id
WHERE f.late_delivery_risk IS NOT NULL
