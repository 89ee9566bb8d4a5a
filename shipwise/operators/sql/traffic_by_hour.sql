-- Visits and summed distinct visitors by hour.
SELECT visit_hour, CAST(SUM(total_visits) AS BIGINT) AS visits,
       CAST(SUM(unique_visitors) AS BIGINT) AS "unique"
FROM rpt_web_traffic WHERE visit_hour IS NOT NULL GROUP BY visit_hour
