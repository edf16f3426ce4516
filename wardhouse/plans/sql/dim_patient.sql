-- Patients with an admission and the attributes of their first admission.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY admittime NULLS FIRST, hadm_id) AS rn
    FROM admissions
)
SELECT p.subject_id, p.gender, p.anchor_age, p.anchor_year, p.anchor_year_group,
       r.ethnicity, r.insurance, r.language, r.marital_status
FROM patients p JOIN ranked r ON r.subject_id = p.subject_id AND r.rn = 1
