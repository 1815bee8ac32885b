-- Each clinical file's lines by what the load does with them.
WITH lines AS (
    SELECT file_name, line_text, CASE WHEN try(json_type(line_text)) = 'OBJECT' THEN line_text::JSON END AS doc
    FROM landing_lines
    WHERE folder = 'clinical'
),
judged AS (
    SELECT
        file_name,
        CASE WHEN regexp_full_match(doc ->> 'diagnosis_date', '\d{4}[-/]\d\d[-/]\d\d(T\d\d:\d\d:\d\d)?')
            THEN try_strptime(doc ->> 'diagnosis_date', ['%Y-%m-%d', '%Y/%m/%d', '%Y-%m-%dT%H:%M:%S'])::DATE
        END AS diagnosis_date,
        CASE
            WHEN NOT regexp_matches(line_text, '\S') THEN 'blank'
            WHEN doc IS NULL THEN 'unreadable'
            WHEN regexp_matches(doc ->> 'disease', '(?i)cancer$') IS NOT TRUE THEN 'other_disease'
            WHEN diagnosis_date IS NULL AND (doc ->> 'diagnosis_date') IS NOT NULL THEN 'bad_date'
            ELSE 'loaded'
        END AS outcome
    FROM lines
)
SELECT
    file_name,
    count(*) AS total_lines,
    count(*) FILTER (outcome = 'blank') AS blank_lines,
    count(*) FILTER (outcome = 'unreadable') AS unreadable_lines,
    count(*) FILTER (outcome = 'other_disease') AS other_disease_lines,
    count(*) FILTER (outcome = 'bad_date') AS bad_date_lines,
    count(*) FILTER (outcome = 'loaded') AS loaded_lines
FROM judged
GROUP BY file_name
