-- The labelled articles with empty strings as nulls, the only change that CSV may make.
SELECT article_id, nullif(ticker, '') AS ticker, nullif(title, '') AS title, nullif(summary, '') AS summary,
    nullif(volatility_level, '') AS volatility_level, nullif(label, '') AS label
FROM labelled_articles
