-- The prepared text of the news.
-- uses: prepared_text
SELECT article_id, title_raw_lower, title_content, title_clean, summary_clean, summary_norm, full_raw, full_norm
FROM prepared_text
WHERE origin = 'news'
