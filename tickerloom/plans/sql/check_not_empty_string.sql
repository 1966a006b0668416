-- Raw articles whose summary holds nothing but spaces.
SELECT article_id, ticker, head, ingested_at FROM bronze_market_news WHERE regexp_full_match(head, ' *')
