-- Every clinical record with the code book's entry for its code.
WITH lines AS (
    SELECT line_id, CASE WHEN try(json_type(line_text)) = 'OBJECT' THEN line_text::JSON END AS doc
    FROM landing_lines
    WHERE folder = 'clinical' AND regexp_matches(line_text, '\S')
)
SELECT
    line_id,
    doc ->> 'patient_id' AS patient_id,
    doc ->> 'diagnosis_code' AS diagnosis_code,
    disease AS code_disease,
    treatment AS code_treatment,
    doctor AS code_doctor
FROM lines
LEFT JOIN diagnosis_codes ON diagnosis_codes.diagnosis_code = (doc ->> 'diagnosis_code')
WHERE doc IS NOT NULL
