-- The vocabularies of the training set.
-- uses: term_counts, clean_labels
SELECT field, term, doc_count, total_count,
    (row_number() OVER (PARTITION BY field ORDER BY total_count DESC, term))::INT AS rank,
    ln((1 + articles) / (1 + doc_count)) + 1 AS idf
FROM (
    SELECT field, term, count(*) AS doc_count, sum(term_count)::BIGINT AS total_count,
        (SELECT count(*) FROM clean_labels) AS articles
    FROM term_counts SEMI JOIN clean_labels USING (article_id)
    WHERE origin = 'labels'
    GROUP BY field, term
)
WHERE if(field = 'title', doc_count <= 0.90 * articles, doc_count BETWEEN 2 AND 0.85 * articles)
QUALIFY rank <= if(field = 'title', 2000, 1500)
