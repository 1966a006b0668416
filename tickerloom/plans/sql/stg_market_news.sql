-- Each article's newest version with a summary and a parsed time.
-- uses: upsert_news
SELECT article_id, ticker, title, ifnull(head, 'Không có tóm tắt') AS summary,
    try_cast(regexp_extract(
        publish_time, '^ *(\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d{1,6})?)?)?) *$', 1
    ) AS TIMESTAMP) AS published_at,
    ingested_at
FROM upsert_news
