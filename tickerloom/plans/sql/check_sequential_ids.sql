-- Skipped and repeated article ids.
SELECT article_id, lag(article_id) OVER (ORDER BY article_id) AS previous_id
FROM bronze_market_news
QUALIFY article_id::HUGEINT - previous_id <> 1
