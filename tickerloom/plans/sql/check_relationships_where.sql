-- Raw articles about tickers without a listed company.
SELECT article_id, ticker, ingested_at
FROM bronze_market_news n
WHERE article_id IS NOT NULL
    AND NOT EXISTS (FROM bronze_company_profiles WHERE symbol = n.ticker AND exchange IN ('MAIN', 'SECOND', 'GROWTH'))
