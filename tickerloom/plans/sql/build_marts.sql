-- What each ticker has in the four marts.
-- uses: dim_stocks, fact_daily_prices, fact_news, analytics_wide
SELECT ticker,
    (SELECT count(*) FROM dim_stocks WHERE ticker IS NOT DISTINCT FROM t.ticker) AS stock_rows,
    (SELECT count(*) FROM fact_daily_prices WHERE ticker = t.ticker) AS price_rows,
    (SELECT count(*) FROM fact_news WHERE ticker = t.ticker) AS news_rows,
    (SELECT count(*) FROM analytics_wide WHERE ticker = t.ticker) AS wide_rows,
    (SELECT count(mapped_transaction_date) FROM analytics_wide WHERE ticker = t.ticker) AS mapped_rows,
    (SELECT count(*) FROM analytics_wide WHERE ticker = t.ticker AND volatility_level = 'High') AS high_volatility_rows,
    (SELECT max(transaction_date) FROM fact_daily_prices WHERE ticker = t.ticker) AS last_price_date,
    (SELECT avg(daily_variance) FROM fact_daily_prices WHERE ticker = t.ticker) AS mean_daily_variance
FROM (SELECT ticker FROM dim_stocks UNION SELECT ticker FROM fact_daily_prices UNION SELECT ticker FROM fact_news) t
