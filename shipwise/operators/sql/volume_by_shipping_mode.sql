-- Late percentage, volume and volume share by shipping mode.
SELECT shipping_mode, late_pct, total, total / SUM(total) OVER () * 100 AS share_pct FROM (
    SELECT shipping_mode,
           CAST(SUM(COALESCE(total_late, 0)) AS DOUBLE) / NULLIF(SUM(total_orders), 0) * 100 AS late_pct,
           CAST(SUM(total_orders) AS BIGINT) AS total
    FROM sliced_kpis WHERE shipping_mode IS NOT NULL GROUP BY shipping_mode
)
