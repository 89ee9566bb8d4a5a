-- Dashboard headline figures, unsliced.
SELECT o.total_orders,
       CAST(o.late AS DOUBLE) / NULLIF(o.total_orders, 0) * 100 AS late_pct,
       r.total_sales, w.total_visits
FROM (SELECT CAST(COALESCE(SUM(total_orders), 0) AS BIGINT) AS total_orders,
             CAST(COALESCE(SUM(total_late), 0) AS BIGINT) AS late FROM rpt_delivery_kpis) o,
     (SELECT COALESCE(SUM(total_sales), 0) AS total_sales FROM rpt_revenue_analysis) r,
     (SELECT CAST(COALESCE(SUM(total_visits), 0) AS BIGINT) AS total_visits FROM rpt_web_traffic) w
