-- The size and share of each class.
-- uses: clean_labels
SELECT label, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share,
    row_number() OVER (ORDER BY count(*) DESC, label) = 1 AS is_majority, count(*) < 50 AS too_small
FROM clean_labels
GROUP BY label
