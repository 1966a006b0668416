-- The sentiment of each ticker's newest article.
-- uses: shown_articles, stg_daily_prices
SELECT ticker, article_id, published_at, sentiment_text, sentiment_score
FROM shown_articles
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY published_at DESC, article_id DESC) = 1
UNION ALL
SELECT DISTINCT upper(ticker), NULL::BIGINT, NULL::TIMESTAMP, 'Trung lập (Mặc định)',
    'positive=0.0%; neutral=100.0%; negative=0.0%'
FROM stg_daily_prices
WHERE upper(ticker) NOT IN (SELECT ticker FROM shown_articles)
