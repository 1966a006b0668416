-- The price band of every bar: the number of band edges at or below its close.
-- uses: stg_daily_prices
SELECT ticker, transaction_date, close_price,
    list_sum([(edge <= close_price)::INT FOR edge IN range(5, 106, 5)])::BIGINT AS bucket
FROM stg_daily_prices
