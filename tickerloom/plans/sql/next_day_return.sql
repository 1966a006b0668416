-- Each bar's return to the next one.
-- uses: stg_daily_prices
SELECT ticker, transaction_date, close_price, lead(close_price) OVER history AS next_day_close,
    (next_day_close - close_price) / nullif(close_price, 0) * 100 AS next_day_return_percentage
FROM stg_daily_prices
WINDOW history AS (PARTITION BY ticker ORDER BY transaction_date)
QUALIFY next_day_close IS NOT NULL
