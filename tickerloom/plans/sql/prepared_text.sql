-- The prepared text of the news and of the labelled articles, told apart by their origin.
-- uses: fact_news
WITH articles AS (
    SELECT 'news' AS origin, article_id, ifnull(title, '') AS title, summary, 'Low' AS volatility_level
    FROM fact_news
    WHERE article_id IS NOT NULL
    UNION ALL
    SELECT 'labels', article_id, ifnull(title, ''), ifnull(summary, ''), volatility_level FROM labelled_articles
), plain AS (
    SELECT *, lower(title) AS title_raw_lower,
        lower(ifnull(regexp_extract_all(title, '^[A-Z]{2,5}:[\s\v\x85\pZ]*(.*)', 1)[1], title)) AS title_content,
        if(regexp_full_match(summary, '[\s\v\x85\pZ]*(None|nan)?[\s\v\x85\pZ]*'), '', lower(summary)) AS summary_clean
    FROM articles
), masked AS (
    SELECT *, [
        regexp_replace(regexp_replace(regexp_replace(text,
            '\p{Nd}+[.,]?\p{Nd}*[\s\v\x85\pZ]*%', 'PCT', 'g'),
            '\p{Nd}+[.,]?\p{Nd}*[\s\v\x85\pZ]*(tỷ|triệu|nghìn)', 'MONEY', 'g'),
            '\p{Nd}+', 'NUM', 'g')
        FOR text IN [title_content, summary_clean]
    ] AS texts
    FROM plain
)
SELECT * EXCLUDE (texts), texts[1] AS title_clean, texts[2] AS summary_norm,
    title_content || ' ' || summary_clean AS full_raw, texts[1] || ' ' || texts[2] AS full_norm
FROM masked
