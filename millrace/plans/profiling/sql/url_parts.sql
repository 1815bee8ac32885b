-- The host, the path and the utm_source of each URL, cut as plain text.
WITH stripped AS (
    SELECT
        page_id,
        url,
        replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', '') AS without_any_scheme,
        replace(replace(url, 'http://', ''), 'https://', '') AS rest
    FROM pages
)
SELECT
    page_id,
    string_split(string_split(without_any_scheme, '/')[1], '?')[1] AS url_host,
    CASE
        WHEN contains(rest, '/') THEN string_split(rest[strpos(rest, '/') + 1:], '?')[1]
        WHEN contains(rest, '?') THEN ''
        ELSE rest
    END AS url_path,
    nullif(string_split(string_split(url, 'utm_source=')[2], '&')[1], '') AS utm_source
FROM stripped
