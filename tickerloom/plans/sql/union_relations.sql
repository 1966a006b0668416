-- Ratios and statement lines as one table.
SELECT * EXCLUDE (item_name)
FROM (
    SELECT 'bronze_financial_ratios' AS source_relation, * FROM bronze_financial_ratios
    UNION ALL BY NAME
    SELECT 'bronze_financial_statements' AS source_relation, * FROM bronze_financial_statements
)
WHERE item_id IS NOT NULL
