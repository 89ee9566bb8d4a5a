-- Items flagged late whose status is not a late delivery.
SELECT order_item_id, order_id, late_delivery_risk, delivery_status FROM stg_orders
WHERE late_delivery_risk = 1 AND delivery_status IS NOT NULL AND delivery_status <> 'Late delivery'
