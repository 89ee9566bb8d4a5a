-- Delivery report rows kept by the default dashboard filter.
SELECT * FROM rpt_delivery_kpis
WHERE market IS NOT NULL AND shipping_mode IS NOT NULL AND department_name IS NOT NULL
