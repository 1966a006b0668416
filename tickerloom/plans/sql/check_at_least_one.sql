-- Tickers whose news never has a summary.
SELECT ticker, count(*) AS row_count FROM bronze_market_news GROUP BY ticker HAVING bool_and(head IS NULL)
