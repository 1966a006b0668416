-- Summaries as the offline model fills them in.
-- uses: fact_news
SELECT article_id, title, if(status = 'generated', 'Tóm tắt: ' || title, summary) AS summary, status
FROM (
    SELECT *, CASE WHEN NOT regexp_full_match(summary, '[\s\v\x85\pZ]*(None|nan)?[\s\v\x85\pZ]*') THEN 'kept'
        WHEN title <> '' THEN 'generated' ELSE 'failed' END AS status
    FROM fact_news
)
