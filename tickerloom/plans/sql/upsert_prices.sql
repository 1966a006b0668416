-- The newest version of each pulled bar.
SELECT * FROM bronze_daily_prices
QUALIFY row_number() OVER (
    PARTITION BY ticker, time ORDER BY ingested_at DESC, open DESC, high DESC, low DESC, close DESC, volume DESC
) = 1
