-- Next admission of each patient and whether it came within 30 days.
WITH nxt AS (
    SELECT hadm_id, subject_id, dischtime,
           lead(hadm_id) OVER (PARTITION BY subject_id ORDER BY admittime NULLS FIRST, hadm_id) AS next_hadm_id,
           lead(admittime) OVER (PARTITION BY subject_id ORDER BY admittime NULLS FIRST, hadm_id) AS next_admit
    FROM admissions
)
SELECT hadm_id, subject_id, next_hadm_id,
       (epoch_us(next_admit) - epoch_us(dischtime)) / 86400000000.0 AS days_to_next,
       coalesce((epoch_us(next_admit) - epoch_us(dischtime)) / 86400000000.0 <= 30, false) AS readmitted_30d
FROM nxt
