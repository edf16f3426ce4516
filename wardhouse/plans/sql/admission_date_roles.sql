-- Admit, discharge and death date keys of each admission.
WITH instants AS (
    SELECT DISTINCT t FROM (
        SELECT unnest([admittime, dischtime, deathtime, edregtime, edouttime]) AS t FROM admissions
        UNION ALL SELECT unnest([intime, outtime]) FROM transfers
        UNION ALL SELECT unnest([intime, outtime]) FROM icustays
        UNION ALL SELECT unnest([starttime, endtime, storetime]) FROM inputevents
        UNION ALL SELECT CAST(chartdate AS TIMESTAMP) FROM omr
    ) WHERE t IS NOT NULL
), dim_date AS (
    SELECT row_number() OVER (ORDER BY t) AS date_id, t AS full_date,
           CASE WHEN month(t) = 2 AND day(t) = 29 THEN t - INTERVAL 1 DAY ELSE t END AS corrected_date, (CASE WHEN month(t) = 2 AND day(t) = 29 THEN t - INTERVAL 1 DAY ELSE t END) + to_years(CAST(floor(year(CASE WHEN month(t) = 2 AND day(t) = 29 THEN t - INTERVAL 1 DAY ELSE t END) / 25) AS INTEGER) + 1927 - year(CASE WHEN month(t) = 2 AND day(t) = 29 THEN t - INTERVAL 1 DAY ELSE t END)) AS rebased_ts
    FROM instants
)
SELECT a.hadm_id, da.date_id AS admit_date_id, dd.date_id AS disch_date_id, dx.date_id AS death_date_id
FROM admissions a
LEFT JOIN dim_date da ON da.full_date = a.admittime
LEFT JOIN dim_date dd ON dd.full_date = a.dischtime
LEFT JOIN dim_date dx ON dx.full_date = a.deathtime
