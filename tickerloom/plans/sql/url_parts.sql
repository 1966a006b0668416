-- The parts of every article's link.
-- uses: upsert_news
SELECT article_id, url,
    string_split_regex(replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', ''), '[/?]')[1]
        AS host,
    string_split(regexp_replace(replace(replace(url, 'http://', ''), 'https://', ''), '^[^/]*/?', ''), '?')[1] AS path,
    nullif(string_split(string_split(url, 'utm_medium=')[2], '&')[1], '') AS utm_medium,
    nullif(string_split(string_split(url, 'id=')[2], '&')[1], '') AS id_parameter
FROM upsert_news
