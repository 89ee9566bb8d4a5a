-- Label and the nine training features of every labelled fact row.
SELECT order_item_id, late_delivery_risk, shipping_mode, market, order_region, customer_segment,
       department_name, days_for_shipment_scheduled, order_item_quantity,
       order_item_discount_rate, order_item_profit_ratio
FROM fct_orders WHERE late_delivery_risk IS NOT NULL
