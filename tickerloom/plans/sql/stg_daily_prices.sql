-- Each ticker's newest version of a day, if that is valid.
SELECT time::DATE AS transaction_date, ticker, open AS open_price, high AS high_price, low AS low_price,
    close AS close_price, volume, ingested_at
FROM (
    SELECT DISTINCT ON (ticker, time::DATE) *
    FROM bronze_daily_prices
    ORDER BY ticker, time::DATE, ingested_at DESC, time DESC, open DESC, high DESC, low DESC, close DESC, volume DESC
)
WHERE open > 0 AND volume >= 0
