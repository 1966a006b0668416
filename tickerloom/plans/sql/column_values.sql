-- The 100 most frequent titles.
SELECT title, count(*) AS row_count, (row_number() OVER (ORDER BY count(*) DESC, title))::INT AS position
FROM bronze_market_news
WHERE title IS NOT NULL
GROUP BY title
QUALIFY position <= 100
