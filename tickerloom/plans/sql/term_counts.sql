-- The word sequences of every prepared text.
-- uses: prepared_text
WITH tokenized AS (
    SELECT origin, article_id, unnest(['title', 'summary']) AS field, regexp_extract_all(
        lower(unnest([title_clean, summary_norm])),
        '[a-zàáạảãâầấậẩẫăằắặẳẵèéẹẻẽêềếệểễìíịỉĩòóọỏõôồốộổỗơờớợởỡùúụủũưừứựửữỳýỵỷỹđ]+'
    ) AS tokens
    FROM prepared_text
), sequences AS (
    SELECT origin, article_id, field, token, token || ' ' || lead(token) OVER text AS pair,
        if(field = 'summary', pair || ' ' || lead(token, 2) OVER text, NULL) AS triple
    FROM (SELECT * EXCLUDE (tokens), unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM tokenized)
    WINDOW text AS (PARTITION BY origin, article_id, field ORDER BY place)
)
SELECT origin, article_id, field, term, count(*) AS term_count
FROM (SELECT *, unnest([token, pair, triple]) AS term FROM sequences)
WHERE term IS NOT NULL
GROUP BY ALL
