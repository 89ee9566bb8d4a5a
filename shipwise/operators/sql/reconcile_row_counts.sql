-- Raw, staged and web row counts and whether raw and staged agree.
SELECT raw_orders, staged_orders, raw_visits,
       raw_orders > 0 AND raw_orders = staged_orders AS passed
FROM (SELECT (SELECT COUNT(*) FROM raw_orders) AS raw_orders,
             (SELECT COUNT(*) FROM stg_orders) AS staged_orders,
             (SELECT COUNT(*) FROM raw_web) AS raw_visits)
