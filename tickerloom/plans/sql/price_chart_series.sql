-- The chart points since the first day with news.
-- uses: stg_daily_prices
SELECT upper(b.ticker) AS ticker,
    row_number() OVER (PARTITION BY upper(b.ticker) ORDER BY transaction_date, b.ticker) AS position,
    transaction_date, strftime(transaction_date, '%d/%m/%Y') AS date_text, open_price * 1000 AS open_dong,
    high_price * 1000 AS high_dong, low_price * 1000 AS low_dong, close_price * 1000 AS close_dong, volume
FROM stg_daily_prices b
WHERE transaction_date >= DATE '2025-10-22'
