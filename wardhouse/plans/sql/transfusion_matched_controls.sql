-- Transfused intensive-care admissions, each with a similar one without transfusion.
WITH blood_products AS (
    SELECT * FROM d_items
    WHERE itemid IN (SELECT itemid FROM inputevents WHERE lower(ordercategoryname) LIKE '%blood%')
), stays AS (
    SELECT hadm_id, gender, CAST(anchor_age // 10 * 10 AS int) AS age_from, admission_type, deathtime IS NOT NULL AS died, admittime,
           hadm_id IN (SELECT hadm_id FROM inputevents WHERE itemid IN (SELECT itemid FROM blood_products)) AS transfused
    FROM admissions JOIN patients USING (subject_id)
    WHERE hadm_id IN (SELECT hadm_id FROM icustays)
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY gender, age_from, admission_type, transfused ORDER BY admittime, hadm_id) AS place FROM stays
)
SELECT c.hadm_id, o.hadm_id AS control_hadm_id, c.gender, c.age_from, c.admission_type, c.died, o.died AS control_died
FROM placed c LEFT JOIN placed o
  ON NOT o.transfused AND (o.gender, o.age_from, o.admission_type, o.place) = (c.gender, c.age_from, c.admission_type, c.place)
WHERE c.transfused
