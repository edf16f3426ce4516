-- Blood-product events and volume within each intensive-care stay.
WITH blood_products AS (
    SELECT * FROM d_items
    WHERE itemid IN (SELECT itemid FROM inputevents WHERE lower(ordercategoryname) LIKE '%blood%')
), blood_events AS (
    SELECT * FROM inputevents WHERE itemid IN (SELECT itemid FROM blood_products)
)
SELECT s.stay_id, s.hadm_id, s.first_careunit, count(b.orderid) AS blood_events,
       coalesce(sum(b.totalamount), 0) AS blood_ml
FROM icustays s LEFT JOIN blood_events b ON b.stay_id = s.stay_id AND b.starttime >= s.intime
     AND (s.outtime IS NULL OR b.starttime <= s.outtime)
GROUP BY 1, 2, 3
