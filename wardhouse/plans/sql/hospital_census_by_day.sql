-- Patients in house, admitted and discharged per day.
WITH stays AS (
    SELECT DISTINCT hadm_id, CAST(admittime AS DATE) AS a, CAST(dischtime AS DATE) AS d
    FROM admissions WHERE dischtime >= admittime
), days AS (
    SELECT hadm_id, a, d, CAST(unnest(generate_series(a, d, INTERVAL 1 DAY)) AS DATE) AS day FROM stays
)
SELECT day, count(DISTINCT hadm_id) AS in_house, count(DISTINCT hadm_id) FILTER (WHERE day = a) AS admitted,
       count(DISTINCT hadm_id) FILTER (WHERE day = d) AS discharged
FROM days GROUP BY day
