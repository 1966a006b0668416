-- How many bars and articles each ticker has, and up to which day.
-- uses: stg_daily_prices, fact_news
SELECT ticker, ifnull(bars, 0) AS bar_count, ifnull(articles, 0) AS article_count,
    ifnull(priced, DATE '2026-06-23') AS latest_price_date, ifnull(published, DATE '2026-06-23') AS latest_news_date
FROM (SELECT upper(ticker) AS ticker, count(*) AS bars, max(transaction_date) AS priced FROM stg_daily_prices GROUP BY 1)
FULL JOIN (
    SELECT upper(ticker) AS ticker, count(*) AS articles, max(published_at)::DATE AS published FROM fact_news GROUP BY 1
) USING (ticker)
