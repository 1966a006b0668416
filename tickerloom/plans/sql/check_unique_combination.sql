-- Bars that were pulled more than once.
SELECT ticker, time, count(*) AS row_count FROM bronze_daily_prices GROUP BY ALL HAVING row_count > 1
