-- Order-item fact: calendar fields and delivery and profitability labels.
SELECT
    order_item_id, order_id, customer_id, order_date, shipping_date, late_delivery_risk,
    date_trunc('month', order_date) AS order_month,
    date_trunc('year', order_date) AS order_year,
    CAST(dayofweek(order_date) AS BIGINT) AS order_day_of_week,
    delivery_status, shipping_mode, days_for_shipping_real, days_for_shipment_scheduled,
    days_late, payment_type, order_status, order_item_quantity, sales, order_item_total,
    order_profit_per_order, benefit_per_order, sales_per_customer, order_item_discount,
    order_item_discount_rate, order_item_product_price, order_item_profit_ratio,
    product_card_id, market, order_region, order_country, order_state, order_city,
    customer_city, customer_state, customer_country, customer_segment, department_id,
    department_name,
    CASE WHEN days_late > 0 THEN 'Late' WHEN days_late = 0 THEN 'On Time'
         WHEN days_late < 0 THEN 'Early' END AS delivery_performance,
    CASE WHEN benefit_per_order < 0 THEN 'Loss' WHEN benefit_per_order = 0 THEN 'Break Even'
         ELSE 'Profit' END AS order_profitability
FROM stg_orders
