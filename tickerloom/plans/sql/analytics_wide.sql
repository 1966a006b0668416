-- Each article with its trading day, that day's return and volatility, and its sentiment.
-- uses: fact_news, next_day_return, volatility_regime
SELECT article.* EXCLUDE (sentiment_score), published_at::DATE AS news_date,
    day.transaction_date AS mapped_transaction_date, next_day_return_percentage, volatility_level,
    ifnull(stored.sentiment_label, 'neutral') AS sentiment_label,
    ifnull(stored.sentiment_score, 'positive=0.0%; neutral=100.0%; negative=0.0%') AS sentiment_score
FROM fact_news article
ASOF LEFT JOIN (FROM next_day_return JOIN volatility_regime USING (ticker, transaction_date)) day
    ON article.ticker = day.ticker AND published_at::DATE <= day.transaction_date
LEFT JOIN bronze_news_sentiment stored USING (article_id)
