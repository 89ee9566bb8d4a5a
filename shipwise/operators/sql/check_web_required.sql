-- NULL counts of the web-visit columns staging requires.
SELECT column_name, null_rows FROM (
    SELECT 'ip_address' AS column_name, COUNT(*) - COUNT(ip_address) AS null_rows FROM stg_web_traffic
    UNION ALL SELECT 'visit_timestamp', COUNT(*) - COUNT(visit_timestamp) FROM stg_web_traffic
    UNION ALL SELECT 'product_name', COUNT(*) - COUNT(product_name) FROM stg_web_traffic
    UNION ALL SELECT 'department_name', COUNT(*) - COUNT(department_name) FROM stg_web_traffic
)
