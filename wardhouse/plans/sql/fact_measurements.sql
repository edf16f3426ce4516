-- Measurement facts on the latest chart date in the look-back, per unit of the patient.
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
), providers AS (
    SELECT row_number() OVER (ORDER BY careunit) AS provider_cd, 'admit' AS eventtype, careunit
    FROM (SELECT DISTINCT coalesce(careunit, 'discharge') AS careunit FROM transfers WHERE eventtype = 'admit')
), latest AS (
    SELECT a.hadm_id, a.subject_id, max(o.chartdate) AS latest_chartdate
    FROM admissions a JOIN omr o ON o.subject_id = a.subject_id
    WHERE CAST(o.chartdate AS TIMESTAMP) BETWEEN a.admittime - INTERVAL 2 YEAR AND a.dischtime
    GROUP BY a.hadm_id, a.subject_id
), units AS (SELECT DISTINCT subject_id, careunit FROM transfers WHERE eventtype = 'admit'), measurement_facts AS (
    SELECT l.hadm_id AS encounter_num,
       l.subject_id AS patient_num,
       o.result_name AS concept_cd,
       p.provider_cd AS provider_id,
       ds.date_id AS start_date,
       CAST(NULL AS BIGINT) AS end_date,
       'T' AS valtype_cd,
       o.result_value AS tval_char,
       CAST(NULL AS VARCHAR) AS valueflag_cd,
       CAST(NULL AS DECIMAL(18,5)) AS quantity_num,
       CAST(NULL AS DECIMAL(18,5)) AS confidence_num,
       CAST(NULL AS DECIMAL(18,5)) AS rate_num,
       CAST(NULL AS DECIMAL(18,5)) AS amount_num,
       CAST(NULL AS DECIMAL(18,5)) AS originalamount_num,
       CAST(NULL AS DECIMAL(18,5)) AS originalrate_num,
       CAST(NULL AS DECIMAL(18,5)) AS patientweight_num,
       CAST(TIMESTAMP '2024-01-01 00:00:00' AS TIMESTAMP) AS update_date,
       CAST(NULL AS TIMESTAMP) AS download_date,
       CAST(NULL AS TIMESTAMP) AS import_date,
       CAST(NULL AS VARCHAR) AS sourcesystem_cd,
       CAST(NULL AS INTEGER) AS upload_id
    FROM latest l
    JOIN omr o ON o.subject_id = l.subject_id AND o.chartdate = l.latest_chartdate AND o.result_name IS NOT NULL
    JOIN units u ON u.subject_id = l.subject_id
    LEFT JOIN providers p ON p.careunit = u.careunit
    LEFT JOIN dim_date ds ON ds.full_date = CAST(o.chartdate AS TIMESTAMP)
)
SELECT * FROM measurement_facts
