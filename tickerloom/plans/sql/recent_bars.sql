-- The 15 newest bars of each ticker.
-- uses: stg_daily_prices
SELECT upper(b.ticker) AS ticker,
    (row_number() OVER (PARTITION BY upper(b.ticker) ORDER BY transaction_date DESC, b.ticker DESC))::INT AS position,
    * EXCLUDE (ticker, ingested_at)
FROM stg_daily_prices b
WHERE transaction_date IS NOT NULL
QUALIFY position <= 15
