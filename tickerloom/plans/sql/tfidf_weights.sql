-- The TF-IDF vectors of the news.
-- uses: ngram_counts, fit_vocabulary, preprocess_articles
SELECT article_id, field, term, ifnull(raw / sqrt(sum(raw * raw) OVER (PARTITION BY article_id, field)), 0) AS weight
FROM (SELECT article_id, unnest(['title', 'summary']) AS field FROM preprocess_articles)
LEFT JOIN (
    SELECT article_id, field, term, (1 + ln(term_count)) * idf AS raw
    FROM ngram_counts JOIN fit_vocabulary USING (field, term)
) USING (article_id, field)
