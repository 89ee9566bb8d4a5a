-- Sales, orders and profit by payment type.
SELECT payment_type, COALESCE(SUM(total_sales), 0) AS sales,
       CAST(SUM(total_orders) AS BIGINT) AS orders, COALESCE(SUM(total_profit), 0) AS profit
FROM sliced_revenue WHERE payment_type IS NOT NULL GROUP BY payment_type
