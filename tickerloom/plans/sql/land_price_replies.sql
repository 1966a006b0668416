-- The recent bars of the usable price replies. As JSON text, a quoted number keeps its quotes and is no number.
-- uses: reply_objects
SELECT reply_id, position::INT AS position, symbol AS ticker, time,
    try_cast((object -> 'open')::VARCHAR AS DOUBLE) AS open,
    try_cast((object -> 'high')::VARCHAR AS DOUBLE) AS high,
    try_cast((object -> 'low')::VARCHAR AS DOUBLE) AS low,
    try_cast((object -> 'close')::VARCHAR AS DOUBLE) AS close,
    CASE WHEN try_cast((object -> 'volume')::VARCHAR AS DOUBLE) % 1 = 0
        THEN try_cast(object ->> 'volume' AS BIGINT) END AS volume,
    run_at AS ingested_at
FROM reply_objects
WHERE feed = 'prices'
