-- The news fact.
-- uses: stg_market_news
SELECT * EXCLUDE (ingested_at), NULL::DOUBLE AS sentiment_score FROM stg_market_news
