-- The verdict of every check.
-- uses: check_accepted_range, check_expression_is_true, check_not_empty_string, check_not_accepted_values
-- uses: check_at_least_one, check_not_constant, check_not_null_proportion, check_unique_combination, check_recency
-- uses: check_cardinality_equality, check_equal_rowcount, check_fewer_rows_than, check_equality
-- uses: check_relationships_where, check_exclusive_ranges, check_sequential_days, check_sequential_ids
SELECT check_name, ifnull(failures, 0)::BIGINT AS failure_count, failure_count = 0 AS passed
FROM (
    SELECT 'check_accepted_range' AS check_name, count(*) AS failures FROM check_accepted_range
    UNION ALL SELECT 'check_expression_is_true', count(*) FROM check_expression_is_true
    UNION ALL SELECT 'check_not_empty_string', count(*) FROM check_not_empty_string
    UNION ALL SELECT 'check_not_accepted_values', count(*) FROM check_not_accepted_values
    UNION ALL SELECT 'check_at_least_one', count(*) FROM check_at_least_one
    UNION ALL SELECT 'check_not_constant', count(*) FROM check_not_constant
    UNION ALL SELECT 'check_not_null_proportion', count(*) FROM check_not_null_proportion
    UNION ALL SELECT 'check_unique_combination', count(*) FROM check_unique_combination
    UNION ALL SELECT 'check_recency', count(*) FROM check_recency
    UNION ALL SELECT 'check_cardinality_equality', count(*) FROM check_cardinality_equality
    UNION ALL SELECT 'check_equal_rowcount', sum(diff_count) FROM check_equal_rowcount
    UNION ALL SELECT 'check_fewer_rows_than', sum(row_count_delta) FROM check_fewer_rows_than
    UNION ALL SELECT 'check_equality', 2 * max(n) FROM (SELECT count(*) AS n FROM check_equality GROUP BY which_diff)
    UNION ALL SELECT 'check_relationships_where', count(*) FROM check_relationships_where
    UNION ALL SELECT 'check_exclusive_ranges', count(*) FROM check_exclusive_ranges
    UNION ALL SELECT 'check_sequential_days', count(*) FROM check_sequential_days
    UNION ALL SELECT 'check_sequential_ids', count(*) FROM check_sequential_ids
)
