-- The three percentages of each stored score.
SELECT article_id, shares[1] AS positive_pct, shares[2] AS neutral_pct, shares[3] AS negative_pct
FROM (
    SELECT article_id,
        [try_cast(text AS DOUBLE) FOR text IN [
            ifnull(regexp_extract_all(sentiment_score, 'positive=([0-9.]+)%', 1)[1], '0'),
            ifnull(regexp_extract_all(sentiment_score, 'neutral=([0-9.]+)%', 1)[1], '100'),
            ifnull(regexp_extract_all(sentiment_score, 'negative=([0-9.]+)%', 1)[1], '0')
        ]] AS found,
        if(list_count(found) = 3, found, [0, 100, 0]) AS shares
    FROM bronze_news_sentiment
)
