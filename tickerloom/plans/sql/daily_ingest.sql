-- The key and stamp of every stored row after the replies are merged into the earlier pulls.
-- uses: replied_keys
SELECT feed, ticker, time, item_id, article_id, max(ingested_at) AS ingested_at
FROM (
    FROM replied_keys
    UNION ALL BY NAME SELECT 'prices' AS feed, ticker, time, ingested_at FROM bronze_daily_prices
    UNION ALL BY NAME SELECT 'quotes' AS feed, ticker, time, ingested_at FROM bronze_realtime_quotes
    UNION ALL BY NAME SELECT 'events' AS feed, ticker, time, ingested_at FROM bronze_corporate_events
    UNION ALL BY NAME SELECT 'profiles' AS feed, ticker, ingested_at FROM bronze_company_profiles
    UNION ALL BY NAME SELECT 'news' AS feed, article_id, ingested_at FROM bronze_market_news
    UNION ALL BY NAME SELECT 'ratios' AS feed, ticker, item_id, ingested_at FROM bronze_financial_ratios
    UNION ALL BY NAME SELECT 'index' AS feed, time, ingested_at FROM bronze_index_prices
    UNION ALL BY NAME SELECT feed, ticker, item_id, ingested_at FROM bronze_financial_statements
        WHERE feed IN ('balance_sheet', 'income_statement', 'cash_flow')
)
GROUP BY ALL
