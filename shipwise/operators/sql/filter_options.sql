-- Values offered by each dashboard filter.
SELECT * FROM (
    SELECT DISTINCT 'market' AS filter, market AS value FROM rpt_delivery_kpis WHERE market IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'shipping_mode', shipping_mode FROM rpt_delivery_kpis WHERE shipping_mode IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'department_name', department_name FROM rpt_delivery_kpis
    WHERE department_name IS NOT NULL
)
ORDER BY filter, value
