-- Order extract with each item's latest applying snapshot replacing its older rows.
WITH latest AS (
    SELECT order_item_id, MAX(snapshot_date) AS latest FROM order_updates GROUP BY order_item_id
)
SELECT DISTINCT b.*, CAST(NULL AS VARCHAR) AS snapshot_date
FROM order_lines b
WHERE b.order_item_id NOT IN (SELECT order_item_id FROM latest)
UNION ALL
SELECT DISTINCT u.*
FROM order_updates u JOIN latest l
  ON u.order_item_id = l.order_item_id AND u.snapshot_date = l.latest
