-- Each bar's move against the mean of the last 30.
-- uses: fact_daily_prices
SELECT ticker, transaction_date, daily_variance, avg(daily_variance) OVER recent AS variance_threshold,
    if(daily_variance > variance_threshold, 'High', 'Low') AS volatility_level
FROM fact_daily_prices
WINDOW recent AS (PARTITION BY ticker ORDER BY transaction_date ROWS 29 PRECEDING)
