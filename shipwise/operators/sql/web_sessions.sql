-- Visitor sessions: an address's visits with no gap of more than 30 minutes.
WITH visits AS (
    SELECT ip_address, visit_timestamp, product_name,
           visit_timestamp - LAG(visit_timestamp) OVER by_time AS gap
    FROM stg_web_traffic
    WHERE ip_address IS NOT NULL AND visit_timestamp IS NOT NULL
    WINDOW by_time AS (PARTITION BY ip_address ORDER BY visit_timestamp)
), numbered AS (
    SELECT *, SUM(CASE WHEN gap <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
                  OVER (PARTITION BY ip_address ORDER BY visit_timestamp) AS session
    FROM visits
)
SELECT ip_address,
       MIN(visit_timestamp) AS session_start,
       MAX(visit_timestamp) AS session_end,
       COUNT(*) AS visits,
       COUNT(DISTINCT product_name) AS products
FROM numbered
GROUP BY ip_address, session
