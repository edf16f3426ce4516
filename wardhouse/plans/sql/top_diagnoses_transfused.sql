-- The twenty diagnoses in the most transfused admissions.
WITH blood_products AS (
    SELECT * FROM d_items
    WHERE itemid IN (SELECT itemid FROM inputevents WHERE lower(ordercategoryname) LIKE '%blood%')
), blood_events AS (
    SELECT * FROM inputevents WHERE itemid IN (SELECT itemid FROM blood_products)
), diagnoses AS (
    SELECT DISTINCT icd_code || '_' || CAST(icd_version AS VARCHAR) AS diagnosis_cd, icd_code, icd_version,
           long_title AS diagnosis_name
    FROM d_icd_diagnoses
), counted AS (
    SELECT g.diagnosis_cd, g.diagnosis_name, count(DISTINCT d.hadm_id) AS admissions
    FROM diagnoses_icd d JOIN diagnoses g ON g.icd_code = d.icd_code AND g.icd_version = d.icd_version
    WHERE d.hadm_id IN (SELECT hadm_id FROM blood_events)
    GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY admissions DESC, diagnosis_cd) AS INTEGER) AS rank,
       diagnosis_cd, diagnosis_name, admissions
FROM counted ORDER BY rank LIMIT 20
