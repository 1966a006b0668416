-- The word sequences of the news.
-- uses: term_counts
SELECT * EXCLUDE (origin) FROM term_counts WHERE origin = 'news'
