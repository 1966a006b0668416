-- The stored sentiment measured against the training labels.
-- uses: clean_labels
WITH compared AS (
    SELECT label, if(lower(sentiment_label) IN ('positive', 'negative'), lower(sentiment_label), 'neutral') AS predicted
    FROM clean_labels LEFT JOIN bronze_news_sentiment USING (article_id)
), rates AS (
    SELECT entry, (SELECT ifnull(avg((label = entry)::INT), 0) FROM compared WHERE predicted = entry) AS "precision",
        (SELECT ifnull(avg((predicted = entry)::INT), 0) FROM compared WHERE label = entry) AS recall,
        (SELECT count(*) FROM compared WHERE label = entry) AS support
    FROM (SELECT unnest(['negative', 'neutral', 'positive']) AS entry)
), classes AS (
    SELECT entry, "precision", recall, ifnull(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1, support
    FROM rates
)
FROM classes
UNION ALL
SELECT 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'weighted avg', ifnull(weighted_avg("precision", nullif(support, 0)), 0),
    ifnull(weighted_avg(recall, nullif(support, 0)), 0), ifnull(weighted_avg(f1, nullif(support, 0)), 0),
    sum(support)::BIGINT
FROM classes
UNION ALL
SELECT 'accuracy', ifnull(avg((label = predicted)::INT), 0) AS accuracy, accuracy, accuracy, count(*) FROM compared
