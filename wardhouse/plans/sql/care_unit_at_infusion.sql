-- As-of care unit of each blood-product event.
WITH blood_products AS (
    SELECT * FROM d_items
    WHERE itemid IN (SELECT itemid FROM inputevents WHERE lower(ordercategoryname) LIKE '%blood%')
), blood_events AS (
    SELECT * FROM inputevents WHERE itemid IN (SELECT itemid FROM blood_products)
), cand AS (
    SELECT e.orderid, e.hadm_id, e.starttime, t.transfer_id, t.careunit,
           row_number() OVER (PARTITION BY e.orderid, e.hadm_id, e.starttime, e.rowid_ ORDER BY t.intime DESC, t.transfer_id) AS rn
    FROM (SELECT *, row_number() OVER () AS rowid_ FROM blood_events) e
    LEFT JOIN transfers t ON t.hadm_id = e.hadm_id AND t.eventtype IN ('admit', 'transfer') AND t.intime <= e.starttime
)
SELECT orderid, hadm_id, starttime, transfer_id, careunit FROM cand WHERE rn = 1
