-- The forbidden exchanges that occur.
SELECT exchange, count(*) AS row_count
FROM bronze_company_profiles
GROUP BY exchange
HAVING exchange IN ('OTC', 'DELISTED', 'UNKNOWN', '')
