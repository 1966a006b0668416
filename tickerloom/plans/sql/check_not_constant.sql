-- Tickers with a single closing price.
SELECT ticker, any_value(p.close) AS close FROM bronze_daily_prices p GROUP BY ticker HAVING count(DISTINCT p.close) = 1
