-- Each ticker's merged and staged bars.
-- uses: upsert_prices, stg_daily_prices
SELECT ticker, ifnull(a.n, 0) AS count_a, ifnull(b.n, 0) AS count_b, abs(count_a - count_b) AS diff_count
FROM (SELECT ticker, count(*) AS n FROM upsert_prices GROUP BY ticker) a
FULL JOIN (SELECT ticker, count(*) AS n FROM stg_daily_prices GROUP BY ticker) b USING (ticker)
