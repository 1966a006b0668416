-- Events whose period is invalid or overlaps the next.
-- uses: upsert_corporate_events
SELECT ticker, time, event_type, start_date, end_date, lead(start_date) OVER periods AS next_start,
    (start_date < end_date) IS TRUE AS range_ok,
    lead(1) OVER periods IS NULL OR (end_date <= next_start) IS TRUE AS gap_ok
FROM upsert_corporate_events
WINDOW periods AS (PARTITION BY ticker, event_type ORDER BY start_date, end_date, time)
QUALIFY NOT (range_ok AND gap_ok)
