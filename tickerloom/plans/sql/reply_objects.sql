-- The objects of the usable replies with their time; bars are limited to the lookback.
-- uses: reply_bodies
WITH listed AS (
    SELECT reply_id, feed, symbol, run_at, unnest(objects) AS object, generate_subscripts(objects, 1) AS position
    FROM reply_bodies
    WHERE status = 200 AND (symbol IS NOT NULL OR feed = 'index')
), timed AS (
    SELECT *, trim(coalesce(object ->> 'time', object ->> 'date'), ' ') AS time_text,
        CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d{1,6})?)?)?')
            THEN try_cast(time_text AS TIMESTAMP) END AS time
    FROM listed
)
SELECT * FROM timed WHERE feed NOT IN ('prices', 'index')
UNION ALL
SELECT * FROM timed WHERE feed IN ('prices', 'index') AND time::DATE BETWEEN run_at::DATE - 3 AND run_at::DATE
QUALIFY row_number() OVER (PARTITION BY reply_id ORDER BY time DESC, position DESC) <= 50
