-- Every version of every feed's keys: when it held, how often it was pulled and which columns it changed.
WITH pulls AS (
    SELECT 'prices' AS feed, ticker, time, NULL::VARCHAR AS item_id, NULL::BIGINT AS article_id, ingested_at,
        to_json(pull) AS content
    FROM (SELECT DISTINCT ON (ticker, time, ingested_at) * FROM bronze_daily_prices ORDER BY ALL DESC) pull
    UNION ALL BY NAME SELECT 'quotes' AS feed, ticker, time, ingested_at, to_json(pull) AS content
    FROM (SELECT DISTINCT ON (ticker, time, ingested_at) * FROM bronze_realtime_quotes ORDER BY ALL DESC) pull
    UNION ALL BY NAME SELECT 'events' AS feed, ticker, time, ingested_at, to_json(pull) AS content
    FROM (SELECT DISTINCT ON (ticker, time, ingested_at) * FROM bronze_corporate_events ORDER BY ALL DESC) pull
    UNION ALL BY NAME SELECT 'profiles' AS feed, ticker, ingested_at, to_json(pull) AS content
    FROM (SELECT DISTINCT ON (ticker, ingested_at) * FROM bronze_company_profiles ORDER BY ALL DESC) pull
    UNION ALL BY NAME SELECT 'news' AS feed, article_id, ingested_at, to_json(pull) AS content
    FROM (SELECT DISTINCT ON (article_id, ingested_at) * FROM bronze_market_news ORDER BY ALL DESC) pull
    UNION ALL BY NAME SELECT 'ratios' AS feed, ticker, item_id, ingested_at, to_json(pull) AS content
    FROM (SELECT DISTINCT ON (ticker, item_id, ingested_at) * FROM bronze_financial_ratios ORDER BY ALL DESC) pull
    UNION ALL BY NAME SELECT 'index' AS feed, time, ingested_at, to_json(pull) AS content
    FROM (SELECT DISTINCT ON (time, ingested_at) * FROM bronze_index_prices ORDER BY ALL DESC) pull
    UNION ALL BY NAME SELECT feed, ticker, item_id, ingested_at, to_json(pull) AS content
    FROM (SELECT DISTINCT ON (feed, ticker, item_id, ingested_at) * FROM bronze_financial_statements
        WHERE feed IN ('balance_sheet', 'income_statement', 'cash_flow') ORDER BY ALL DESC) pull
), paired AS (
    SELECT *, lag(content, 1, content)
        OVER (PARTITION BY feed, ticker, time, item_id, article_id ORDER BY ingested_at) AS earlier
    FROM pulls
), compared AS (
    SELECT *, [name FOR name IN json_keys(content) IF name <> 'ingested_at'
        AND (content ->> name) IS DISTINCT FROM (earlier ->> name)
        AND NOT list_has_all(['0.0', '-0.0'], [(content -> name)::VARCHAR, (earlier -> name)::VARCHAR])] AS changed
    FROM paired
), numbered AS (
    SELECT *, 1 + count_if(len(changed) > 0)
        OVER (PARTITION BY feed, ticker, time, item_id, article_id ORDER BY ingested_at)::INT AS version_no
    FROM compared
)
SELECT feed, ticker, time, item_id, article_id, version_no, min(ingested_at) AS valid_from,
    lead(min(ingested_at)) OVER (PARTITION BY feed, ticker, time, item_id, article_id ORDER BY version_no) AS valid_to,
    count(*) AS pull_count, arg_min(changed, ingested_at) AS changed_columns
FROM numbered
GROUP BY feed, ticker, time, item_id, article_id, version_no
