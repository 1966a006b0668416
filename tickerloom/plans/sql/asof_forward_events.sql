-- Each event with the first bar on or after its start.
-- uses: upsert_corporate_events, stg_daily_prices
SELECT e.ticker, time, event_type, start_date, transaction_date, close_price, volume,
    (transaction_date - start_date)::INT AS days_waited
FROM upsert_corporate_events e
ASOF LEFT JOIN stg_daily_prices b ON e.ticker = b.ticker AND start_date <= transaction_date
