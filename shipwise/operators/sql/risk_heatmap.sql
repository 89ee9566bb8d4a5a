-- Late percentage for every shipping mode and market pair; 0 for empty pairs.
WITH modes AS (SELECT DISTINCT shipping_mode FROM sliced_risk),
     markets AS (SELECT DISTINCT market FROM sliced_risk),
     cells AS (
        SELECT shipping_mode, market,
               CAST(SUM(COALESCE(total_late, 0)) AS DOUBLE) / NULLIF(SUM(total_orders), 0) * 100
                   AS late_pct
        FROM sliced_risk GROUP BY shipping_mode, market)
SELECT m.shipping_mode, k.market,
       CASE WHEN c.shipping_mode IS NULL THEN 0.0 ELSE c.late_pct END AS late_pct
FROM modes m CROSS JOIN markets k
LEFT JOIN cells c ON c.shipping_mode = m.shipping_mode AND c.market = k.market
