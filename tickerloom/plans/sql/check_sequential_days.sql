-- Bars that don't follow the previous one by a day.
-- uses: stg_daily_prices
SELECT ticker, transaction_date, lag(transaction_date) OVER history AS previous_date,
    (transaction_date - previous_date)::INT AS gap_days
FROM stg_daily_prices
WINDOW history AS (PARTITION BY ticker ORDER BY transaction_date)
QUALIFY gap_days > 1
