-- Distinct non-null instants of the thirteen time columns.
WITH instants AS (
    SELECT DISTINCT t FROM (
        SELECT unnest([admittime, dischtime, deathtime, edregtime, edouttime]) AS t FROM admissions
        UNION ALL SELECT unnest([intime, outtime]) FROM transfers
        UNION ALL SELECT unnest([intime, outtime]) FROM icustays
        UNION ALL SELECT unnest([starttime, endtime, storetime]) FROM inputevents
        UNION ALL SELECT CAST(chartdate AS TIMESTAMP) FROM omr
    ) WHERE t IS NOT NULL
)
SELECT t AS full_date FROM instants
