-- Last close, last change and total volume since the first day with news.
-- uses: stg_daily_prices
SELECT ticker, last_date, closes[-1] AS last_close,
    if(len(closes) = 1 OR closes[-2] = 0, 0, (closes[-1] - closes[-2]) / closes[-2] * 100) AS pct_change, total_volume
FROM (
    SELECT upper(b.ticker) AS ticker, max(transaction_date) AS last_date,
        list(close_price ORDER BY transaction_date, b.ticker) AS closes, sum(volume)::BIGINT AS total_volume
    FROM stg_daily_prices b
    WHERE transaction_date >= DATE '2025-10-22'
    GROUP BY 1
)
