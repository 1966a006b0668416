-- Each run's expected and occurring fields per feed, with their values counted by JSON type.
-- uses: reply_bodies
WITH declared AS (
    SELECT feed, column_name AS field_name
    FROM information_schema.columns
    JOIN (VALUES ('prices', 'bronze_daily_prices'), ('quotes', 'bronze_realtime_quotes'),
        ('profiles', 'bronze_company_profiles'), ('news', 'bronze_market_news'), ('events', 'bronze_corporate_events'),
        ('balance_sheet', 'bronze_financial_statements'), ('income_statement', 'bronze_financial_statements'),
        ('cash_flow', 'bronze_financial_statements'), ('ratios', 'bronze_financial_ratios'),
        ('index', 'bronze_index_prices')) feeds(feed, table_name) USING (table_name)
    WHERE column_name NOT IN ('ticker', 'feed', 'ingested_at')
), records AS (
    SELECT run_at, feed, reply_id, unnest(objects) AS object, generate_subscripts(objects, 1) AS position
    FROM reply_bodies
    WHERE status = 200 AND (symbol IS NOT NULL OR feed = 'index') AND feed IN (SELECT feed FROM declared)
), found AS (
    SELECT run_at, feed, entry.key AS field_name, arg_max(entry.type, entry.id) AS kind
    FROM records, json_each(object) AS entry
    GROUP BY run_at, feed, reply_id, position, entry.key
), totals AS (
    SELECT run_at, feed, count(*) AS record_count FROM records GROUP BY ALL
), named AS (
    SELECT run_at, feed, field_name FROM found
    UNION
    SELECT run_at, feed, field_name FROM totals JOIN declared USING (feed)
)
SELECT run_at, feed, field_name,
    CASE WHEN count(declared.feed) = 0 THEN 'new' WHEN count(kind) = 0 THEN 'absent' ELSE 'known' END AS status,
    record_count, record_count - count(kind) AS missing_count,
    count(*) FILTER (kind = 'NULL') AS null_count,
    count(*) FILTER (kind = 'BOOLEAN') AS boolean_count,
    count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS number_count,
    count(*) FILTER (kind = 'VARCHAR') AS string_count,
    count(*) FILTER (kind IN ('ARRAY', 'OBJECT')) AS nested_count
FROM named
JOIN totals USING (run_at, feed)
LEFT JOIN found USING (run_at, feed, field_name)
LEFT JOIN declared USING (feed, field_name)
GROUP BY run_at, feed, field_name, record_count
