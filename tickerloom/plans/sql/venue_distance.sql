-- The distance from the office to every event's venue.
-- uses: upsert_corporate_events
SELECT ticker, time, venue_lat, venue_lon, 3961 * 2 * atan2(sqrt(share), sqrt(1 - share)) AS distance_mi,
    distance_mi * 1.60934 AS distance_km
FROM (
    SELECT *, sin(radians(venue_lat - 10.77) / 2) ** 2
        + cos(radians(10.77)) * cos(radians(venue_lat)) * sin(radians(venue_lon - 106.70) / 2) ** 2 AS share
    FROM upsert_corporate_events
)
