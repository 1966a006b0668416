-- Tickers with too few summaries.
SELECT ticker, count(*) AS row_count, count(head) / count(*) AS not_null_proportion
FROM bronze_market_news
GROUP BY ticker
HAVING 100 * count(head) < 85 * count(*)
