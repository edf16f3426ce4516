-- Rebased date-times shared by several source instants.
WITH instants AS (
    SELECT DISTINCT t FROM (
        SELECT unnest([admittime, dischtime, deathtime, edregtime, edouttime]) AS t FROM admissions
        UNION ALL SELECT unnest([intime, outtime]) FROM transfers
        UNION ALL SELECT unnest([intime, outtime]) FROM icustays
        UNION ALL SELECT unnest([starttime, endtime, storetime]) FROM inputevents
        UNION ALL SELECT CAST(chartdate AS TIMESTAMP) FROM omr
    ) WHERE t IS NOT NULL
), r AS (SELECT t, (CASE WHEN month(t) = 2 AND day(t) = 29 THEN t - INTERVAL 1 DAY ELSE t END) + to_years(CAST(floor(year(CASE WHEN month(t) = 2 AND day(t) = 29 THEN t - INTERVAL 1 DAY ELSE t END) / 25) AS INTEGER) + 1927 - year(CASE WHEN month(t) = 2 AND day(t) = 29 THEN t - INTERVAL 1 DAY ELSE t END)) AS rebased_ts FROM instants)
SELECT rebased_ts, count(DISTINCT t) AS instants, min(t) AS first_full_date, max(t) AS last_full_date
FROM r GROUP BY 1 HAVING count(DISTINCT t) >= 2
