-- Visits and visit share by time of day.
SELECT time_of_day, visits, visits / SUM(visits) OVER () * 100 AS share_pct FROM (
    SELECT time_of_day, CAST(SUM(total_visits) AS BIGINT) AS visits
    FROM rpt_web_traffic WHERE time_of_day IS NOT NULL GROUP BY time_of_day
)
