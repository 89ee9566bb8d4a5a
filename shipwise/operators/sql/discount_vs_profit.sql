-- Unweighted means of group mean discount and profit ratios, and sales, by market.
SELECT market, AVG(avg_discount_rate) AS avg_discount_rate, AVG(avg_profit_ratio) AS avg_profit_ratio,
       COALESCE(SUM(total_sales), 0) AS total_sales
FROM sliced_revenue WHERE market IS NOT NULL GROUP BY market
