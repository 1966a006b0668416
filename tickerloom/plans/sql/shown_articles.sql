-- The wide rows with the ticker and the sentiment as the dashboard shows them.
-- uses: analytics_wide
SELECT * REPLACE (upper(ticker) AS ticker),
    CASE lower(sentiment_label) WHEN 'positive' THEN 'Tích cực' WHEN 'negative' THEN 'Tiêu cực' ELSE 'Trung lập' END
        AS sentiment_text
FROM analytics_wide
