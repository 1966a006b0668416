-- The current quote of each ticker.
SELECT DISTINCT ON (ticker) *
FROM bronze_realtime_quotes
ORDER BY ticker, time DESC, ingested_at DESC, price DESC, bid_price DESC, ask_price DESC, total_volume DESC,
    foreign_buy_volume DESC
