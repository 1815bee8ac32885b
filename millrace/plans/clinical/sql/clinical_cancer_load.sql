-- The cancer diagnoses whose date, if they have one, can be read.
WITH lines AS (
    SELECT CASE WHEN try(json_type(line_text)) = 'OBJECT' THEN line_text::JSON END AS doc
    FROM landing_lines
    WHERE folder = 'clinical' AND regexp_matches(line_text, '\S')
)
SELECT
    doc ->> 'patient_id' AS patient_id,
    doc ->> 'hospital_id' AS hospital_id,
    doc ->> 'diagnosis_code' AS diagnosis_code,
    doc ->> 'disease' AS disease,
    CASE WHEN regexp_full_match(doc ->> 'diagnosis_date', '\d{4}[-/]\d\d[-/]\d\d(T\d\d:\d\d:\d\d)?')
        THEN try_strptime(doc ->> 'diagnosis_date', ['%Y-%m-%d', '%Y/%m/%d', '%Y-%m-%dT%H:%M:%S'])::DATE
    END AS diagnosis_date,
    doc ->> 'treatment' AS treatment,
    doc ->> 'doctor' AS doctor
FROM lines
WHERE regexp_matches(doc ->> 'disease', '(?i)cancer$')
    AND (diagnosis_date IS NOT NULL OR (doc ->> 'diagnosis_date') IS NULL)
