-- The price fact.
-- uses: stg_daily_prices
SELECT md5(ifnull(transaction_date::VARCHAR, '_dbt_utils_surrogate_key_null_') || '-' || ticker) AS price_key,
    * EXCLUDE (ingested_at),
    if(lag(close_price) OVER history IS NULL, 0,
        abs((close_price - lag(close_price) OVER history) / nullif(lag(close_price) OVER history, 0)) * 100
    ) AS daily_variance
FROM stg_daily_prices
WINDOW history AS (PARTITION BY ticker ORDER BY transaction_date)
