-- Diagnosis facts of every code billed in a transfused admission.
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
), diagnoses AS (
    SELECT DISTINCT icd_code || '_' || CAST(icd_version AS VARCHAR) AS diagnosis_cd, icd_code, icd_version,
           long_title AS diagnosis_name
    FROM d_icd_diagnoses
), diagnosis_facts AS (
    SELECT d.hadm_id AS encounter_num,
       d.subject_id AS patient_num,
       g.diagnosis_cd AS concept_cd,
       p.provider_cd AS provider_id,
       ds.date_id AS start_date,
       de.date_id AS end_date,
       'N' AS valtype_cd,
       CAST(NULL AS VARCHAR) AS tval_char,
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
    FROM diagnoses_icd d
    LEFT JOIN transfers t ON t.subject_id = d.subject_id AND t.hadm_id = d.hadm_id AND t.eventtype = 'admit'
    LEFT JOIN diagnoses g ON g.icd_code = d.icd_code AND g.icd_version = d.icd_version
    LEFT JOIN providers p ON p.careunit = t.careunit
    LEFT JOIN admissions a ON a.subject_id = d.subject_id AND a.hadm_id = d.hadm_id
    LEFT JOIN dim_date ds ON ds.full_date = a.admittime
    LEFT JOIN dim_date de ON de.full_date = a.dischtime
    WHERE d.icd_code IN (SELECT icd_code FROM diagnoses_icd
                         WHERE hadm_id IN (SELECT hadm_id FROM inputevents
                                           WHERE itemid IN (SELECT itemid FROM blood_products)))
)
SELECT * FROM diagnosis_facts
