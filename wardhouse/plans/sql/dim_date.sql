-- Date dimension: dense keys in instant order and the rebased calendar.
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
SELECT date_id, full_date, corrected_date, rebased_ts, CAST(year(rebased_ts) AS INTEGER) AS year,
       CAST(month(rebased_ts) AS INTEGER) AS month, CAST(day(rebased_ts) AS INTEGER) AS day,
       CAST(hour(rebased_ts) AS INTEGER) AS hour, CAST(minute(rebased_ts) AS INTEGER) AS minute,
       CAST(dayofweek(rebased_ts) + 1 AS INTEGER) AS day_of_week, CAST(quarter(rebased_ts) AS INTEGER) AS quarter,
       CASE WHEN month(rebased_ts) <= 6 THEN 1 ELSE 2 END AS semester
FROM dim_date
