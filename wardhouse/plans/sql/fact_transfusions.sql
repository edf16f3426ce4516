-- Transfusion facts: one per blood event and admitting unit with a provider.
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
), blood_products AS (
    SELECT * FROM d_items
    WHERE itemid IN (SELECT itemid FROM inputevents WHERE lower(ordercategoryname) LIKE '%blood%')
), providers AS (
    SELECT row_number() OVER (ORDER BY careunit) AS provider_cd, 'admit' AS eventtype, careunit
    FROM (SELECT DISTINCT coalesce(careunit, 'discharge') AS careunit FROM transfers WHERE eventtype = 'admit')
), transfusions AS (
    SELECT e.hadm_id AS encounter_num,
       e.subject_id AS patient_num,
       CAST(e.itemid AS VARCHAR) AS concept_cd,
       p.provider_cd AS provider_id,
       ds.date_id AS start_date,
       de.date_id AS end_date,
       'N' AS valtype_cd,
       e.ordercategoryname AS tval_char,
       CAST(e.isopenbag AS VARCHAR) AS valueflag_cd,
       CAST(round(CAST(e.totalamount AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 5)) AS quantity_num,
       CAST(NULL AS DECIMAL(18,5)) AS confidence_num,
       CAST(round(CAST(e.rate AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 5)) AS rate_num,
       CAST(round(CAST(e.amount AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 5)) AS amount_num,
       CAST(round(CAST(e.originalamount AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 5)) AS originalamount_num,
       CAST(round(CAST(e.originalrate AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 5)) AS originalrate_num,
       CAST(round(CAST(e.patientweight AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 5)) AS patientweight_num,
       CAST(TIMESTAMP '2024-01-01 00:00:00' AS TIMESTAMP) AS update_date,
       CAST(NULL AS TIMESTAMP) AS download_date,
       CAST(NULL AS TIMESTAMP) AS import_date,
       CAST(NULL AS VARCHAR) AS sourcesystem_cd,
       CAST(NULL AS INTEGER) AS upload_id
    FROM inputevents e
    JOIN transfers t ON t.subject_id = e.subject_id AND t.hadm_id = e.hadm_id AND t.eventtype = 'admit'
    JOIN providers p ON p.careunit = t.careunit
    LEFT JOIN dim_date ds ON ds.full_date = e.starttime
    LEFT JOIN dim_date de ON de.full_date = e.endtime
    WHERE e.itemid IN (SELECT itemid FROM blood_products)
)
SELECT * FROM transfusions
