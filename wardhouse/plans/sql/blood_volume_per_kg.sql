-- Blood volume per kilogram of the largest plausible weight per admission.
WITH blood_products AS (
    SELECT * FROM d_items
    WHERE itemid IN (SELECT itemid FROM inputevents WHERE lower(ordercategoryname) LIKE '%blood%')
), blood_events AS (
    SELECT * FROM inputevents WHERE itemid IN (SELECT itemid FROM blood_products)
)
SELECT hadm_id, sum(totalamount) AS total_ml,
       max(CASE WHEN patientweight BETWEEN 20 AND 400 THEN patientweight END) AS weight_kg,
       sum(totalamount) / max(CASE WHEN patientweight BETWEEN 20 AND 400 THEN patientweight END) AS ml_per_kg
FROM blood_events GROUP BY hadm_id
