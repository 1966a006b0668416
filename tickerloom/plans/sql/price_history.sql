-- Every staged bar under short column names.
-- uses: stg_daily_prices
SELECT upper(ticker) AS ticker, transaction_date AS date, open_price AS open, high_price AS high, low_price AS low,
    close_price AS close, volume
FROM stg_daily_prices
