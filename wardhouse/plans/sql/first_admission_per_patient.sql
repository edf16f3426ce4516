-- Each patient's first admission and number of admissions.
SELECT subject_id, arg_min_null(hadm_id, (admittime IS NOT NULL, admittime, hadm_id)) AS first_hadm_id,
       arg_min_null(admittime, (admittime IS NOT NULL, admittime, hadm_id)) AS first_admittime,
       count(*) AS admissions
FROM admissions GROUP BY subject_id
