-- Each ticker's articles, newest first, paired with every article of the same title.
-- uses: shown_articles, upsert_news
WITH links AS (
    SELECT title, article_id AS link_article_id,
        regexp_replace(url, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS address
    FROM upsert_news
)
SELECT ticker,
    row_number() OVER (PARTITION BY ticker ORDER BY published_at DESC, article_id DESC, link_article_id DESC) AS position,
    article_id, link_article_id, title, summary,
    ifnull(strftime(published_at, '%d/%m/%Y %H:%M'), 'Không rõ ngày') AS published_text, sentiment_text, sentiment_score,
    CASE WHEN address LIKE '/%' THEN 'https://news.example' || address WHEN address NOT IN ('', 'None', 'nan')
        THEN address END AS link,
    'Tổng hợp' AS source
FROM shown_articles LEFT JOIN links USING (title)
