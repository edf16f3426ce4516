-- Hours from admission to the first blood product, per transfused admission.
WITH blood_products AS (
    SELECT * FROM d_items
    WHERE itemid IN (SELECT itemid FROM inputevents WHERE lower(ordercategoryname) LIKE '%blood%')
), first_given AS (
    SELECT hadm_id, subject_id, min(starttime) AS first_transfusion, count(*) AS blood_events
    FROM inputevents
    WHERE itemid IN (SELECT itemid FROM blood_products) AND hadm_id IS NOT NULL
    GROUP BY 1, 2
), admitted AS (
    SELECT hadm_id, min(admittime) AS admittime FROM admissions GROUP BY 1
)
SELECT f.hadm_id, f.subject_id, a.admittime, f.first_transfusion, f.blood_events,
       (epoch_us(f.first_transfusion) - epoch_us(a.admittime)) / 3600000000.0 AS hours_to_first_transfusion
FROM first_given f LEFT JOIN admitted a ON a.hadm_id = f.hadm_id
