-- The profiles without contact details, renamed, with empty strings as nulls.
SELECT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END AS "co_\0"
FROM (SELECT * EXCLUDE (address, phone, fax, email) FROM bronze_company_profiles)
