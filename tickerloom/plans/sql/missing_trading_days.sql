-- The index's trading days on which a ticker has no bar, within its history.
-- uses: stg_daily_prices
WITH expected AS (
    SELECT ticker, missing_date
    FROM (SELECT ticker, min(transaction_date) AS since, max(transaction_date) AS until FROM stg_daily_prices GROUP BY 1)
    JOIN (SELECT DISTINCT time::DATE AS missing_date FROM bronze_index_prices) ON missing_date BETWEEN since AND until
)
SELECT e.ticker, missing_date,
    if(EXISTS (FROM bronze_daily_prices r WHERE r.ticker = e.ticker AND r.time::DATE = missing_date),
        'rejected', 'not_pulled') AS reason,
    transaction_date AS previous_date, close_price AS previous_close
FROM expected e ASOF JOIN stg_daily_prices b ON e.ticker = b.ticker AND missing_date >= transaction_date
WHERE missing_date - transaction_date > 0
