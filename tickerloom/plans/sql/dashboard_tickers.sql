-- The tickers with news, or the fallback list if there are none.
-- uses: fact_news
WITH known AS (SELECT DISTINCT upper(ticker) AS ticker FROM fact_news WHERE ticker <> '')
SELECT ticker, row_number() OVER (ORDER BY ticker) AS position FROM known
UNION ALL
SELECT unnest(['HPG', 'FPT', 'VCB', 'VNM', 'MWG']), unnest(range(1, 6)) WHERE NOT EXISTS (FROM known)
