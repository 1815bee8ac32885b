-- Dated cancer diagnoses and their patients per hospital and month.
WITH lines AS (
    SELECT CASE WHEN try(json_type(line_text)) = 'OBJECT' THEN line_text::JSON END AS doc
    FROM landing_lines
    WHERE folder = 'clinical' AND regexp_matches(line_text, '\S')
),
diagnoses AS (
    SELECT
        doc ->> 'hospital_id' AS hospital_id,
        doc ->> 'patient_id' AS patient_id,
        doc ->> 'treatment' AS treatment,
        CASE WHEN regexp_full_match(doc ->> 'diagnosis_date', '\d{4}[-/]\d\d[-/]\d\d(T\d\d:\d\d:\d\d)?')
            THEN try_strptime(doc ->> 'diagnosis_date', ['%Y-%m-%d', '%Y/%m/%d', '%Y-%m-%dT%H:%M:%S'])::DATE
        END AS diagnosis_date
    FROM lines
    WHERE regexp_matches(doc ->> 'disease', '(?i)cancer$')
)
SELECT
    hospital_id,
    date_trunc('month', diagnosis_date)::DATE AS month_start,
    count(*) AS diagnosis_rows,
    count(DISTINCT patient_id) AS patient_count,
    count(*) FILTER (coalesce(treatment, '') = '') AS untreated_rows
FROM diagnoses
WHERE diagnosis_date IS NOT NULL
GROUP BY ALL
