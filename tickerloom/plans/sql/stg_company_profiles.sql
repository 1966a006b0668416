-- Each symbol's newest profile with typed capital and listing date.
SELECT DISTINCT ON (symbol) symbol, company_type, exchange, ceo_name, p.charter_capital::DOUBLE AS charter_capital,
    try_strptime(nullif(regexp_extract(p.listing_date, '^ *(\d\d?/\d\d?/\d{4}) *$', 1), ''), '%d/%m/%Y')::DATE
        AS listing_date,
    ingested_at
FROM bronze_company_profiles p
ORDER BY symbol, ingested_at DESC, company_type DESC, exchange DESC, ceo_name DESC, p.charter_capital DESC,
    p.listing_date DESC
