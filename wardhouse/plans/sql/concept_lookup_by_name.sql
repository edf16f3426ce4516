-- The single concept named 'Packed Red Blood Cells'.
WITH blood_products AS (
    SELECT * FROM d_items
    WHERE itemid IN (SELECT itemid FROM inputevents WHERE lower(ordercategoryname) LIKE '%blood%')
), diagnoses AS (
    SELECT DISTINCT icd_code || '_' || CAST(icd_version AS VARCHAR) AS diagnosis_cd, icd_code, icd_version,
           long_title AS diagnosis_name
    FROM d_icd_diagnoses
), concepts AS (
    SELECT '/mimic4/items/' || CAST(itemid AS VARCHAR) AS concept_path, CAST(itemid AS VARCHAR) AS concept_cd,
           label AS name_char, 'mimic4' AS sourcesystem_cd FROM blood_products
    UNION ALL
    SELECT '/stage_area_1/diagnoses_dimension/' || replace(diagnosis_cd, ' ', '_'), diagnosis_cd, diagnosis_name,
           'stage_area_1' FROM diagnoses
    UNION ALL
    SELECT '/mimic4/omr/' || replace(result_name, ' ', '_'), result_name, result_name, 'mimic4'
    FROM (SELECT DISTINCT result_name FROM omr)
)
SELECT concept_cd, concept_path, sourcesystem_cd FROM concepts
WHERE name_char = 'Packed Red Blood Cells'
  AND (SELECT count(*) FROM concepts WHERE name_char = 'Packed Red Blood Cells') = 1
