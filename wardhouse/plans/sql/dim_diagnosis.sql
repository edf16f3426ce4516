-- Diagnosis dimension keyed by code and version.
WITH diagnoses AS (
    SELECT DISTINCT icd_code || '_' || CAST(icd_version AS VARCHAR) AS diagnosis_cd, icd_code, icd_version,
           long_title AS diagnosis_name
    FROM d_icd_diagnoses
)
SELECT * FROM diagnoses
