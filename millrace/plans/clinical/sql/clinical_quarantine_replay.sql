-- Every unreadable line and every cancer diagnosis, once dates may also be written dd.MM.yyyy.
WITH lines AS (
    SELECT line_id, file_name, CASE WHEN try(json_type(line_text)) = 'OBJECT' THEN line_text::JSON END AS doc
    FROM landing_lines
    WHERE folder = 'clinical' AND regexp_matches(line_text, '\S')
),
judged AS (
    SELECT
        line_id,
        file_name,
        doc ->> 'diagnosis_date' AS written,
        CASE WHEN regexp_full_match(written, '\d{4}[-/]\d\d[-/]\d\d(T\d\d:\d\d:\d\d)?')
            THEN try_strptime(written, ['%Y-%m-%d', '%Y/%m/%d', '%Y-%m-%dT%H:%M:%S'])::DATE END AS usual,
        CASE WHEN regexp_full_match(written, '\d\d\.\d\d\.\d{4}')
            THEN try_strptime(written, '%d.%m.%Y')::DATE END AS dotted,
        CASE
            WHEN doc IS NULL THEN 'unreadable'
            WHEN written IS NULL OR usual IS NOT NULL THEN 'loaded'
            WHEN dotted IS NOT NULL THEN 'recovered'
            ELSE 'bad_date'
        END AS outcome,
        CASE WHEN outcome != 'bad_date' THEN doc END AS kept
    FROM lines
    WHERE doc IS NULL OR regexp_matches(doc ->> 'disease', '(?i)cancer$')
)
SELECT
    line_id,
    file_name,
    outcome,
    kept ->> 'patient_id' AS patient_id,
    kept ->> 'hospital_id' AS hospital_id,
    kept ->> 'diagnosis_code' AS diagnosis_code,
    kept ->> 'disease' AS disease,
    coalesce(usual, dotted) AS diagnosis_date,
    kept ->> 'treatment' AS treatment,
    kept ->> 'doctor' AS doctor
FROM judged
