-- Values beyond the declared lengths and ranges, zero counts included.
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
), concepts AS (
    SELECT '/mimic4/items/' || CAST(itemid AS VARCHAR) AS concept_path, CAST(itemid AS VARCHAR) AS concept_cd,
           label AS name_char, 'mimic4' AS sourcesystem_cd FROM blood_products
    UNION ALL
    SELECT '/stage_area_1/diagnoses_dimension/' || replace(diagnosis_cd, ' ', '_'), diagnosis_cd, diagnosis_name,
           'stage_area_1' FROM diagnoses
    UNION ALL
    SELECT '/mimic4/omr/' || replace(result_name, ' ', '_'), result_name, result_name, 'mimic4'
    FROM (SELECT DISTINCT result_name FROM omr)
), facts AS (SELECT * FROM measurement_facts UNION ALL SELECT * FROM diagnosis_facts UNION ALL SELECT * FROM transfusions),
first_adm AS (
    SELECT subject_id, row_number() OVER (PARTITION BY subject_id ORDER BY admittime NULLS FIRST, hadm_id) AS rn FROM admissions
), patient_dim AS (
    SELECT p.* FROM patients p WHERE p.subject_id IN (SELECT subject_id FROM first_adm)
)
SELECT 'concept_dimension' AS table_name, 'concept_path' AS column_name, count(*) FILTER (WHERE concept_path IS NOT NULL AND length(concept_path) > 700) AS bad_rows FROM concepts
UNION ALL
SELECT 'concept_dimension' AS table_name, 'concept_cd' AS column_name, count(*) FILTER (WHERE concept_cd IS NOT NULL AND length(concept_cd) > 50) AS bad_rows FROM concepts
UNION ALL
SELECT 'concept_dimension' AS table_name, 'name_char' AS column_name, count(*) FILTER (WHERE name_char IS NOT NULL AND length(name_char) > 2000) AS bad_rows FROM concepts
UNION ALL
SELECT 'concept_dimension' AS table_name, 'sourcesystem_cd' AS column_name, count(*) FILTER (WHERE sourcesystem_cd IS NOT NULL AND length(sourcesystem_cd) > 50) AS bad_rows FROM concepts
UNION ALL
SELECT 'observation_fact' AS table_name, 'concept_cd' AS column_name, count(*) FILTER (WHERE concept_cd IS NOT NULL AND length(concept_cd) > 50) AS bad_rows FROM facts
UNION ALL
SELECT 'observation_fact' AS table_name, 'valtype_cd' AS column_name, count(*) FILTER (WHERE valtype_cd IS NOT NULL AND length(valtype_cd) > 50) AS bad_rows FROM facts
UNION ALL
SELECT 'observation_fact' AS table_name, 'tval_char' AS column_name, count(*) FILTER (WHERE tval_char IS NOT NULL AND length(tval_char) > 255) AS bad_rows FROM facts
UNION ALL
SELECT 'observation_fact' AS table_name, 'valueflag_cd' AS column_name, count(*) FILTER (WHERE valueflag_cd IS NOT NULL AND length(valueflag_cd) > 50) AS bad_rows FROM facts
UNION ALL
SELECT 'observation_fact' AS table_name, 'sourcesystem_cd' AS column_name, count(*) FILTER (WHERE sourcesystem_cd IS NOT NULL AND length(sourcesystem_cd) > 50) AS bad_rows FROM facts
UNION ALL
SELECT 'observation_fact' AS table_name, 'encounter_num' AS column_name, count(*) FILTER (WHERE encounter_num IS NOT NULL AND (encounter_num < 0 OR encounter_num > 4294967295)) AS bad_rows FROM facts
UNION ALL
SELECT 'observation_fact' AS table_name, 'patient_num' AS column_name, count(*) FILTER (WHERE patient_num IS NOT NULL AND (patient_num < 0 OR patient_num > 4294967295)) AS bad_rows FROM facts
UNION ALL
SELECT 'observation_fact' AS table_name, 'quantity_num' AS column_name, count(*) FILTER (WHERE quantity_num IS NOT NULL AND abs(quantity_num) >= 10000000000000) AS bad_rows FROM facts
UNION ALL
SELECT 'observation_fact' AS table_name, 'rate_num' AS column_name, count(*) FILTER (WHERE rate_num IS NOT NULL AND abs(rate_num) >= 10000000000000) AS bad_rows FROM facts
UNION ALL
SELECT 'observation_fact' AS table_name, 'amount_num' AS column_name, count(*) FILTER (WHERE amount_num IS NOT NULL AND abs(amount_num) >= 10000000000000) AS bad_rows FROM facts
UNION ALL
SELECT 'observation_fact' AS table_name, 'originalamount_num' AS column_name, count(*) FILTER (WHERE originalamount_num IS NOT NULL AND abs(originalamount_num) >= 10000000000000) AS bad_rows FROM facts
UNION ALL
SELECT 'observation_fact' AS table_name, 'originalrate_num' AS column_name, count(*) FILTER (WHERE originalrate_num IS NOT NULL AND abs(originalrate_num) >= 10000000000000) AS bad_rows FROM facts
UNION ALL
SELECT 'observation_fact' AS table_name, 'patientweight_num' AS column_name, count(*) FILTER (WHERE patientweight_num IS NOT NULL AND abs(patientweight_num) >= 10000000000000) AS bad_rows FROM facts
UNION ALL
SELECT 'diagnoses_dimension' AS table_name, 'diagnosis_cd' AS column_name, count(*) FILTER (WHERE diagnosis_cd IS NOT NULL AND length(diagnosis_cd) > 10) AS bad_rows FROM diagnoses
UNION ALL
SELECT 'diagnoses_dimension' AS table_name, 'icd_code' AS column_name, count(*) FILTER (WHERE icd_code IS NOT NULL AND length(icd_code) > 10) AS bad_rows FROM diagnoses
UNION ALL
SELECT 'diagnoses_dimension' AS table_name, 'diagnosis_name' AS column_name, count(*) FILTER (WHERE diagnosis_name IS NOT NULL AND length(diagnosis_name) > 1000) AS bad_rows FROM diagnoses
UNION ALL
SELECT 'provider_dimension' AS table_name, 'eventtype' AS column_name, count(*) FILTER (WHERE eventtype IS NOT NULL AND length(eventtype) > 50) AS bad_rows FROM providers
UNION ALL
SELECT 'provider_dimension' AS table_name, 'careunit' AS column_name, count(*) FILTER (WHERE careunit IS NOT NULL AND length(careunit) > 1000) AS bad_rows FROM providers
UNION ALL
SELECT 'admissions_dim' AS table_name, 'subject_id' AS column_name, count(*) FILTER (WHERE subject_id IS NOT NULL AND (subject_id < 0 OR subject_id > 4294967295)) AS bad_rows FROM admissions
UNION ALL
SELECT 'admissions_dim' AS table_name, 'hadm_id' AS column_name, count(*) FILTER (WHERE hadm_id IS NOT NULL AND (hadm_id < 0 OR hadm_id > 4294967295)) AS bad_rows FROM admissions
UNION ALL
SELECT 'patients_dimension' AS table_name, 'anchor_age' AS column_name, count(*) FILTER (WHERE anchor_age IS NOT NULL AND (anchor_age < 0 OR anchor_age > 255)) AS bad_rows FROM patient_dim
UNION ALL
SELECT 'patients_dimension' AS table_name, 'anchor_year' AS column_name, count(*) FILTER (WHERE anchor_year IS NOT NULL AND (anchor_year < 0 OR anchor_year > 65535)) AS bad_rows FROM patient_dim
