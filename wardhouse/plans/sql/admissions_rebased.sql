-- Admissions with their three times rebased.
SELECT subject_id, hadm_id, (CASE WHEN month(admittime) = 2 AND day(admittime) = 29 THEN admittime - INTERVAL 1 DAY ELSE admittime END) + to_years(CAST(floor(year(CASE WHEN month(admittime) = 2 AND day(admittime) = 29 THEN admittime - INTERVAL 1 DAY ELSE admittime END) / 25) AS INTEGER) + 1927 - year(CASE WHEN month(admittime) = 2 AND day(admittime) = 29 THEN admittime - INTERVAL 1 DAY ELSE admittime END)) AS admittime, (CASE WHEN month(dischtime) = 2 AND day(dischtime) = 29 THEN dischtime - INTERVAL 1 DAY ELSE dischtime END) + to_years(CAST(floor(year(CASE WHEN month(dischtime) = 2 AND day(dischtime) = 29 THEN dischtime - INTERVAL 1 DAY ELSE dischtime END) / 25) AS INTEGER) + 1927 - year(CASE WHEN month(dischtime) = 2 AND day(dischtime) = 29 THEN dischtime - INTERVAL 1 DAY ELSE dischtime END)) AS dischtime,
       (CASE WHEN month(deathtime) = 2 AND day(deathtime) = 29 THEN deathtime - INTERVAL 1 DAY ELSE deathtime END) + to_years(CAST(floor(year(CASE WHEN month(deathtime) = 2 AND day(deathtime) = 29 THEN deathtime - INTERVAL 1 DAY ELSE deathtime END) / 25) AS INTEGER) + 1927 - year(CASE WHEN month(deathtime) = 2 AND day(deathtime) = 29 THEN deathtime - INTERVAL 1 DAY ELSE deathtime END)) AS deathtime, admission_type, admit_provider_id, admission_location,
       discharge_location, insurance, language, marital_status, ethnicity
FROM admissions
