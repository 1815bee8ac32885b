-- The lines whose disease is a cancer, as they were written.
WITH lines AS (
    SELECT line_id, line_text, CASE WHEN try(json_type(line_text)) = 'OBJECT' THEN line_text::JSON END AS doc
    FROM landing_lines
    WHERE folder = 'clinical' AND regexp_matches(line_text, '\S')
)
SELECT
    line_id,
    doc ->> 'disease' AS disease,
    len(list_distinct(json_keys(doc)))::INTEGER AS field_count,
    regexp_replace(line_text, '^\s+|\s+$', '', 'g') AS record_json
FROM lines
WHERE regexp_matches(doc ->> 'disease', '(?i)cancer$')
