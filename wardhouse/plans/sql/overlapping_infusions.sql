-- Overlapping pairs of blood-product events per admission (brute force).
WITH blood_products AS (
    SELECT * FROM d_items
    WHERE itemid IN (SELECT itemid FROM inputevents WHERE lower(ordercategoryname) LIKE '%blood%')
), blood_events AS (
    SELECT * FROM inputevents WHERE itemid IN (SELECT itemid FROM blood_products)
), ev AS (
    SELECT DISTINCT hadm_id, orderid, starttime AS s, endtime AS e FROM blood_events WHERE endtime >= starttime
), pairs AS (
    SELECT a.hadm_id, a.orderid AS x, b.orderid AS y FROM ev a JOIN ev b
      ON a.hadm_id = b.hadm_id AND a.orderid < b.orderid AND a.s < b.e AND b.s < a.e
)
SELECT hadm_id, count(*) AS overlapping_pairs,
       (SELECT count(DISTINCT v) FROM (SELECT x AS v FROM pairs p2 WHERE p2.hadm_id = p.hadm_id
                                       UNION ALL SELECT y FROM pairs p3 WHERE p3.hadm_id = p.hadm_id)) AS events_involved
FROM pairs p GROUP BY hadm_id
