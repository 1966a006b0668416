-- The newest version of each pulled article.
SELECT DISTINCT ON (article_id) *
FROM bronze_market_news
ORDER BY article_id, ingested_at DESC, ticker DESC, title DESC, head DESC, publish_time DESC, url DESC
