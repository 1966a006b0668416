-- The key and newest stamp of every row that the replies bring.
-- uses: reply_objects
SELECT feed,
    if(feed <> 'index' AND feed <> 'news', symbol, NULL) AS ticker,
    if(feed IN ('prices', 'quotes', 'events', 'index'), time, NULL) AS time,
    if(feed IN ('balance_sheet', 'income_statement', 'cash_flow', 'ratios')
        AND json_type(object, 'item_id') = 'VARCHAR', object ->> 'item_id', NULL) AS item_id,
    if(feed = 'news', try_cast((object -> 'article_id')::VARCHAR AS BIGINT), NULL) AS article_id,
    max(run_at) AS ingested_at
FROM reply_objects
WHERE feed IN ('prices', 'quotes', 'profiles', 'news', 'events', 'balance_sheet', 'income_statement', 'cash_flow',
    'ratios', 'index')
GROUP BY ALL
