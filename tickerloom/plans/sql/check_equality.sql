-- Labelled articles that differ from their current version.
-- uses: fact_news
WITH labelled AS (SELECT article_id, ticker, title, summary FROM labelled_articles),
latest AS (SELECT article_id, ticker, title, summary FROM fact_news SEMI JOIN labelled USING (article_id))
SELECT 'a_minus_b' AS which_diff, * FROM (FROM labelled EXCEPT FROM latest)
UNION ALL
SELECT 'b_minus_a', * FROM (FROM latest EXCEPT FROM labelled)
