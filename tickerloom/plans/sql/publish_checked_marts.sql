-- Each column rule's failures in its mart, and whether all stay within one row in fifty.
-- uses: dim_stocks, fact_daily_prices, fact_news, analytics_wide
WITH outcomes(mart, column_name, holds) AS (
    SELECT 'dim_stocks', 'charter_capital', charter_capital > 0 FROM dim_stocks
    UNION ALL SELECT 'fact_daily_prices', 'close_price', close_price > 0 FROM fact_daily_prices
    UNION ALL SELECT 'fact_daily_prices', 'high_price', high_price >= low_price FROM fact_daily_prices
    UNION ALL SELECT 'fact_news', 'published_at', published_at IS NOT NULL FROM fact_news
    UNION ALL SELECT 'analytics_wide', 'mapped_transaction_date', mapped_transaction_date >= news_date FROM analytics_wide
    UNION ALL SELECT 'analytics_wide', 'sentiment_label', sentiment_label IN ('positive', 'neutral', 'negative')
    FROM analytics_wide
)
SELECT *, bool_and(passed) OVER () AS published
FROM (
    SELECT mart, column_name, count(*) AS row_count, count(*) FILTER (NOT holds) AS failure_count,
        50 * failure_count <= row_count AS passed
    FROM outcomes
    GROUP BY mart, column_name
)
