-- Raw rows whose references point at no parent row.
SELECT 'admissions.subject_id->patients.subject_id' AS relation, count(*) AS orphan_rows, count(DISTINCT (c.subject_id)) AS orphan_values
FROM admissions c WHERE c.subject_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.subject_id = c.subject_id)
UNION ALL
SELECT 'transfers.hadm_id->admissions.hadm_id' AS relation, count(*) AS orphan_rows, count(DISTINCT (c.hadm_id)) AS orphan_values
FROM transfers c WHERE c.hadm_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM admissions p WHERE p.hadm_id = c.hadm_id)
UNION ALL
SELECT 'icustays.hadm_id->admissions.hadm_id' AS relation, count(*) AS orphan_rows, count(DISTINCT (c.hadm_id)) AS orphan_values
FROM icustays c WHERE c.hadm_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM admissions p WHERE p.hadm_id = c.hadm_id)
UNION ALL
SELECT 'inputevents.hadm_id->admissions.hadm_id' AS relation, count(*) AS orphan_rows, count(DISTINCT (c.hadm_id)) AS orphan_values
FROM inputevents c WHERE c.hadm_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM admissions p WHERE p.hadm_id = c.hadm_id)
UNION ALL
SELECT 'inputevents.stay_id->icustays.stay_id' AS relation, count(*) AS orphan_rows, count(DISTINCT (c.stay_id)) AS orphan_values
FROM inputevents c WHERE c.stay_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM icustays p WHERE p.stay_id = c.stay_id)
UNION ALL
SELECT 'inputevents.itemid->d_items.itemid' AS relation, count(*) AS orphan_rows, count(DISTINCT (c.itemid)) AS orphan_values
FROM inputevents c WHERE c.itemid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM d_items p WHERE p.itemid = c.itemid)
UNION ALL
SELECT 'diagnoses_icd.hadm_id->admissions.hadm_id' AS relation, count(*) AS orphan_rows, count(DISTINCT (c.hadm_id)) AS orphan_values
FROM diagnoses_icd c WHERE c.hadm_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM admissions p WHERE p.hadm_id = c.hadm_id)
UNION ALL
SELECT 'diagnoses_icd.icd_code->d_icd_diagnoses.icd_code' AS relation, count(*) AS orphan_rows, count(DISTINCT (c.icd_code, c.icd_version)) AS orphan_values
FROM diagnoses_icd c WHERE c.icd_code IS NOT NULL AND c.icd_version IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM d_icd_diagnoses p WHERE p.icd_code = c.icd_code AND p.icd_version = c.icd_version)
UNION ALL
SELECT 'omr.subject_id->patients.subject_id' AS relation, count(*) AS orphan_rows, count(DISTINCT (c.subject_id)) AS orphan_values
FROM omr c WHERE c.subject_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.subject_id = c.subject_id)
