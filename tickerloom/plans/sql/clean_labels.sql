-- The articles with a valid label, its index and its class weight.
SELECT article_id, title, summary, volatility_level, label, (dense_rank() OVER (ORDER BY label) - 1)::INT AS label_index,
    count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS class_weight
FROM (
    SELECT * REPLACE (
        regexp_extract(lower(label), '^[\s\v\x85\pZ]*(negative|neutral|positive)[\s\v\x85\pZ]*$', 1) AS label
    )
    FROM labelled_articles
)
WHERE label <> ''
