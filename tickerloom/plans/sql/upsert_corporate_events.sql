-- The newest version of each pulled announcement.
SELECT DISTINCT ON (ticker, time) *
FROM bronze_corporate_events
ORDER BY ticker, time, ingested_at DESC, event_type DESC, event_title DESC, start_date DESC, end_date DESC,
    cash_per_share DESC, venue_lat DESC, venue_lon DESC
