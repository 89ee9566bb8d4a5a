-- Sales and profit by market.
SELECT market, COALESCE(SUM(total_sales), 0) AS sales, COALESCE(SUM(total_profit), 0) AS profit
FROM sliced_revenue WHERE market IS NOT NULL GROUP BY market ORDER BY sales DESC, market
