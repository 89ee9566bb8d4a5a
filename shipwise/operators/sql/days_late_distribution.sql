-- Items and late-flagged items per shipping mode and days late.
SELECT shipping_mode, days_late, COUNT(*) AS items,
       COUNT(CASE WHEN late_delivery_risk = 1 THEN 1 END) AS flagged_late
FROM fct_orders GROUP BY shipping_mode, days_late
