-- The market's totals for every calendar day.
-- uses: stg_daily_prices, fact_news
SELECT date_day, date_day - DATE '2015-01-04' AS generated_number,
    (SELECT count(*) FROM stg_daily_prices WHERE transaction_date = date_day) AS bar_count,
    (SELECT ifnull(sum(volume), 0)::BIGINT FROM stg_daily_prices WHERE transaction_date = date_day) AS total_volume,
    (SELECT count(*) FROM fact_news WHERE published_at::DATE = date_day) AS article_count
FROM (SELECT range::DATE AS date_day FROM range(DATE '2015-01-05', DATE '2026-06-24', INTERVAL 1 DAY))
