-- The pairs of article id and row count that only one table has.
SELECT side, article_id, count(*) AS num_rows
FROM (SELECT 'a' AS side, article_id FROM bronze_market_news UNION ALL SELECT 'b', article_id FROM bronze_news_sentiment)
GROUP BY side, article_id
QUALIFY count(*) OVER (PARTITION BY article_id, num_rows) = 1
