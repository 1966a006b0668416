-- Each ticker's articles by label and by volatility.
-- uses: analytics_wide
SELECT ticker, count(*) FILTER (sentiment_label = 'positive') AS n_positive,
    count(*) FILTER (sentiment_label = 'neutral') AS n_neutral,
    count(*) FILTER (sentiment_label = 'negative') AS n_negative,
    count(*) FILTER (volatility_level = 'High') AS n_high, count(*) FILTER (volatility_level = 'Low') AS n_low
FROM analytics_wide
GROUP BY ticker
