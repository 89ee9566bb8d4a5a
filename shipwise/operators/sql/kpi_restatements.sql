-- Monthly figures of the base extract and of the merged orders after each snapshot.
WITH states AS (
    SELECT as_of, ROW_NUMBER() OVER (ORDER BY as_of NULLS FIRST) AS nth
    FROM (SELECT CAST(NULL AS VARCHAR) AS as_of UNION ALL SELECT DISTINCT snapshot_date FROM order_updates)
), latest AS (
    SELECT s.as_of, u.order_item_id, MAX(u.snapshot_date) AS source
    FROM states s JOIN order_updates u ON u.snapshot_date <= s.as_of GROUP BY ALL
), merged AS (
    SELECT s.nth, b.order_date, b.late_delivery_risk, b.benefit_per_order
    FROM states s CROSS JOIN (SELECT DISTINCT * FROM order_lines) b
    LEFT JOIN latest l ON l.as_of = s.as_of AND l.order_item_id = b.order_item_id
    WHERE l.source IS NULL
    UNION ALL
    SELECT s.nth, u.order_date, u.late_delivery_risk, u.benefit_per_order
    FROM states s JOIN latest l ON l.as_of = s.as_of
    JOIN (SELECT DISTINCT * FROM order_updates) u
      ON u.order_item_id = l.order_item_id AND u.snapshot_date = l.source
), figures AS (
    SELECT nth, date_trunc('month', try_strptime(order_date, '%m/%d/%Y %H:%M')) AS order_month,
           COUNT(*) AS order_items, COUNT(CASE WHEN late_delivery_risk = 1 THEN 1 END) AS late_items,
           CAST(SUM(COALESCE(benefit_per_order, 0)::DECIMAL(18, 6)) AS DOUBLE) AS total_benefit
    FROM merged GROUP BY ALL
)
SELECT s.as_of, f.order_month, f.order_items, f.late_items,
       CAST((20000 * f.late_items + f.order_items) // (2 * f.order_items) AS DOUBLE) / 100 AS late_pct,
       f.total_benefit,
       CASE WHEN f.nth > 1 THEN f.late_items - COALESCE(p.late_items, 0) END AS late_change,
       CASE WHEN f.nth > 1 THEN ROUND(f.total_benefit - COALESCE(p.total_benefit, 0), 2) END AS benefit_change
FROM figures f JOIN states s USING (nth)
LEFT JOIN figures p ON p.nth = f.nth - 1 AND p.order_month IS NOT DISTINCT FROM f.order_month
