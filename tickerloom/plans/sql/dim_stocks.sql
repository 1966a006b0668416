-- The stock dimension.
-- uses: stg_company_profiles
SELECT symbol AS ticker, * EXCLUDE (symbol, ingested_at) FROM stg_company_profiles
