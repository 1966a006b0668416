-- The outcome of every planned call.
-- uses: ticker_universe, reply_bodies
WITH calls AS (
    SELECT ticker AS symbol, unnest(['prices', 'quotes', 'profiles', 'news', 'events', 'balance_sheet',
        'income_statement', 'cash_flow', 'ratios']) AS feed
    FROM ticker_universe
    UNION ALL
    SELECT NULL, 'index'
)
SELECT c.symbol, c.feed, reply_id,
    CASE WHEN reply_id IS NULL THEN 'missing' WHEN status IS DISTINCT FROM 200 THEN 'failed'
        WHEN objects IS NULL THEN 'malformed' WHEN len(objects) = 0 THEN 'empty' ELSE 'ok' END AS outcome,
    if(outcome = 'ok', len(objects), 0) AS record_count
FROM calls c LEFT JOIN reply_bodies r ON r.feed = c.feed AND r.symbol IS NOT DISTINCT FROM c.symbol
QUALIFY row_number() OVER (PARTITION BY c.symbol, c.feed ORDER BY run_at DESC, reply_id DESC) = 1
