-- The head of the dashboard for each ticker with news.
-- uses: data_coverage, ticker_kpis, latest_sentiment, parse_scores
SELECT ticker, strftime(latest_price_date, '%d/%m/%Y') AS price_date_text,
    strftime(latest_news_date, '%d/%m/%Y') AS news_date_text,
    format('{:,} ₫', printf('%.0f', last_close * 1000)::BIGINT) AS close_text,
    printf('%+.2f%%', pct_change) AS change_text, format('{:,} CP', total_volume) AS volume_text, sentiment_text,
    ifnull(positive_pct, 0) AS positive_pct, ifnull(neutral_pct, 100) AS neutral_pct,
    ifnull(negative_pct, 0) AS negative_pct
FROM data_coverage
JOIN latest_sentiment USING (ticker)
LEFT JOIN ticker_kpis USING (ticker)
LEFT JOIN parse_scores USING (article_id)
WHERE article_count > 0 AND ticker <> ''
