-- Admissions with blood-product events, count and volume.
WITH blood_products AS (
    SELECT * FROM d_items
    WHERE itemid IN (SELECT itemid FROM inputevents WHERE lower(ordercategoryname) LIKE '%blood%')
), blood_events AS (
    SELECT * FROM inputevents WHERE itemid IN (SELECT itemid FROM blood_products)
)
SELECT hadm_id, subject_id, count(*) AS blood_events, sum(totalamount) AS blood_ml FROM blood_events GROUP BY 1, 2
