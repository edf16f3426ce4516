-- Per admission: count, volume and rebased duration of 'Packed Red Blood Cells' transfusions.
WITH blood_items AS (
    SELECT itemid FROM d_items
    WHERE itemid IN (SELECT itemid FROM inputevents WHERE lower(ordercategoryname) LIKE '%blood%')
), concepts AS (
    SELECT CAST(itemid AS VARCHAR) AS concept_cd, label AS name_char FROM d_items
    WHERE itemid IN (SELECT itemid FROM blood_items)
    UNION ALL
    SELECT DISTINCT icd_code || '_' || CAST(icd_version AS VARCHAR), long_title FROM d_icd_diagnoses
    UNION ALL
    SELECT DISTINCT result_name, result_name FROM omr
), providers AS (
    SELECT DISTINCT coalesce(careunit, 'discharge') AS careunit FROM transfers WHERE eventtype = 'admit'
), units AS (
    SELECT t.subject_id, t.hadm_id FROM transfers t JOIN providers p ON t.careunit = p.careunit
    WHERE t.eventtype = 'admit'
), facts AS (
    SELECT e.hadm_id, e.starttime AS s, e.endtime AS f,
           CAST(round(CAST(e.totalamount AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 5)) AS q
    FROM inputevents e JOIN units u ON e.subject_id = u.subject_id AND e.hadm_id = u.hadm_id
    WHERE e.itemid IN (SELECT itemid FROM blood_items)
      AND CAST(e.itemid AS VARCHAR) = (SELECT concept_cd FROM concepts WHERE name_char = 'Packed Red Blood Cells')
), folded AS (
    SELECT hadm_id, q,
           CASE WHEN month(s) = 2 AND day(s) = 29 THEN s - INTERVAL 1 DAY ELSE s END AS s,
           CASE WHEN month(f) = 2 AND day(f) = 29 THEN f - INTERVAL 1 DAY ELSE f END AS f
    FROM facts
), rebased AS (
    SELECT hadm_id, q,
           s + to_years(CAST(floor(year(s) / 25) AS INTEGER) + 1927 - year(s)) AS s,
           f + to_years(CAST(floor(year(f) / 25) AS INTEGER) + 1927 - year(f)) AS f
    FROM folded
)
SELECT hadm_id AS encounter_num,
       count(*) AS procedures_amount,
       CAST(sum(q) AS DECIMAL(28, 5)) AS total_product_to_admission_ml,
       CAST(round(CAST(sum(date_sub('minute', s, f)) AS DECIMAL(38, 6)) / 60, 4) AS DOUBLE)
           AS total_procedures_time_hours
FROM rebased
GROUP BY hadm_id
ORDER BY total_product_to_admission_ml DESC NULLS LAST, encounter_num
