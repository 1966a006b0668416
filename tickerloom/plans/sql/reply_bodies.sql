-- Each reply with its objects, which are null unless the body is an array of objects.
WITH arrays AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' THEN body -> '$[*]' END END AS items
    FROM feed_replies
)
SELECT * EXCLUDE (items, body),
    CASE WHEN len([item FOR item IN items IF json_type(item) IS DISTINCT FROM 'OBJECT']) = 0 THEN items END AS objects
FROM arrays
