-- Each ticker's labelled articles and all its articles.
-- uses: fact_news
SELECT ticker, ifnull(a.n, 0) AS count_a, ifnull(b.n, 0) AS count_b,
    if(count_a = count_b, 1, greatest(count_a - count_b, 0)) AS row_count_delta
FROM (SELECT ticker, count(*) AS n FROM labelled_articles GROUP BY ticker) a
FULL JOIN (SELECT ticker, count(*) AS n FROM fact_news GROUP BY ticker) b USING (ticker)
