-- Patient attributes over time: one row per run of admissions that agree on all four.
WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY admittime NULLS FIRST, hadm_id) AS n
    FROM admissions WHERE subject_id IN (SELECT subject_id FROM patients)
), flagged AS (
    SELECT o.*, CASE WHEN p.n IS NOT NULL AND o.ethnicity IS NOT DISTINCT FROM p.ethnicity
                      AND o.insurance IS NOT DISTINCT FROM p.insurance AND o.language IS NOT DISTINCT FROM p.language
                      AND o.marital_status IS NOT DISTINCT FROM p.marital_status THEN 0 ELSE 1 END AS changed
    FROM ordered o LEFT JOIN ordered p ON p.subject_id = o.subject_id AND p.n = o.n - 1
), numbered AS (
    SELECT *, sum(changed) OVER (PARTITION BY subject_id ORDER BY n) AS version_no FROM flagged
), versions AS (
    SELECT subject_id, CAST(version_no AS INTEGER) AS version_no, ethnicity, insurance, language, marital_status,
           min(admittime) AS valid_from, count(*) AS admissions
    FROM numbered GROUP BY ALL
)
SELECT subject_id, version_no, ethnicity, insurance, language, marital_status, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(version_no) OVER w IS NULL AS is_current, admissions
FROM versions WINDOW w AS (PARTITION BY subject_id ORDER BY version_no)
