-- The replies that cannot be used, with the first reason that applies.
-- uses: reply_bodies
SELECT r.*,
    CASE WHEN r.feed NOT IN ('prices', 'quotes', 'profiles', 'news', 'events', 'balance_sheet', 'income_statement',
            'cash_flow', 'ratios', 'index') THEN 'unknown_feed'
        WHEN r.status IS DISTINCT FROM 200 THEN 'failed'
        WHEN objects IS NULL THEN 'malformed'
        WHEN r.symbol IS NULL AND r.feed <> 'index' THEN 'no_symbol' END AS reason
FROM feed_replies r JOIN reply_bodies USING (reply_id)
WHERE reason IS NOT NULL
