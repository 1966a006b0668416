-- Tickers whose prices have gone stale.
SELECT ticker, max(time) AS most_recent, TIMESTAMP '2026-06-21' AS threshold
FROM bronze_daily_prices
GROUP BY ticker
HAVING most_recent < threshold
