-- Returns after news, by exchange, month, sentiment and volatility.
-- uses: analytics_wide, dim_stocks
SELECT exchange, date_trunc('month', news_date)::DATE AS news_month,
    if(lower(sentiment_label) IN ('positive', 'negative'), lower(sentiment_label), 'neutral') AS sentiment,
    volatility_level, count(*) AS article_count, count(DISTINCT ticker) AS ticker_count,
    count(next_day_return_percentage) AS return_count,
    count(*) FILTER (next_day_return_percentage > 0) AS rise_count,
    avg(next_day_return_percentage) AS mean_return
FROM analytics_wide LEFT JOIN dim_stocks USING (ticker)
GROUP BY ALL
