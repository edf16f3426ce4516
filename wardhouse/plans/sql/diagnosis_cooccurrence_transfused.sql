-- The fifty diagnosis pairs found together in the most transfused admissions, by forming every pair.
WITH blood_products AS (
    SELECT * FROM d_items
    WHERE itemid IN (SELECT itemid FROM inputevents WHERE lower(ordercategoryname) LIKE '%blood%')
), transfused AS (
    SELECT DISTINCT hadm_id FROM inputevents WHERE itemid IN (SELECT itemid FROM blood_products)
), diagnoses AS (
    SELECT DISTINCT icd_code || '_' || CAST(icd_version AS VARCHAR) AS diagnosis_cd, icd_code, icd_version
    FROM d_icd_diagnoses
), held AS (
    SELECT DISTINCT d.hadm_id, g.diagnosis_cd
    FROM diagnoses_icd d JOIN diagnoses g ON g.icd_code = d.icd_code AND g.icd_version = d.icd_version
    WHERE d.hadm_id IN (SELECT hadm_id FROM transfused)
), pairs AS (
    SELECT a.diagnosis_cd AS diagnosis_a, b.diagnosis_cd AS diagnosis_b, count(*) AS admissions
    FROM held a JOIN held b ON a.hadm_id = b.hadm_id AND a.diagnosis_cd < b.diagnosis_cd
    GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY admissions DESC, diagnosis_a, diagnosis_b) AS INTEGER) AS rank,
       diagnosis_a, diagnosis_b, admissions
FROM pairs ORDER BY rank LIMIT 50
