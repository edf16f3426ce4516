-- One wide row per admission for research.
WITH blood AS (
    SELECT hadm_id, count(*) AS blood_events, count(DISTINCT itemid) AS blood_products, sum(totalamount) AS blood_ml
    FROM (SELECT DISTINCT * FROM inputevents)
    WHERE itemid IN (SELECT itemid FROM inputevents WHERE lower(ordercategoryname) LIKE '%blood%')
      AND itemid IN (SELECT itemid FROM d_items)
    GROUP BY hadm_id
)
SELECT a.hadm_id, a.subject_id, a.admission_type, p.gender, p.anchor_age,
       epoch(a.dischtime - a.admittime) / 3600 AS stay_hours,
       coalesce((SELECT sum(epoch(i.outtime - i.intime)) / 3600 FROM icustays i WHERE i.hadm_id = a.hadm_id), 0) AS icu_hours,
       (SELECT count(*) FROM (SELECT DISTINCT icd_code, icd_version FROM diagnoses_icd d WHERE d.hadm_id = a.hadm_id)) AS diagnoses,
       coalesce(b.blood_events, 0) AS blood_events, coalesce(b.blood_products, 0) AS blood_products,
       coalesce(b.blood_ml, 0) AS blood_ml, a.deathtime IS NOT NULL AS died
FROM admissions a LEFT JOIN patients p ON p.subject_id = a.subject_id LEFT JOIN blood b ON b.hadm_id = a.hadm_id
