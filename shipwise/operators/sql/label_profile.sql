-- Row count, class counts and late rate of the label.
SELECT rows, late, not_late, rows - late - not_late AS other,
       CAST(late AS DOUBLE) / NULLIF(late + not_late, 0) AS late_rate
FROM (SELECT COUNT(*) AS rows,
             COUNT(CASE WHEN late_delivery_risk = 1 THEN 1 END) AS late,
             COUNT(CASE WHEN late_delivery_risk = 0 THEN 1 END) AS not_late
      FROM fct_orders)
