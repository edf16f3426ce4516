-- Latest weight on or before the day of each blood-product event.
WITH blood_products AS (
    SELECT * FROM d_items
    WHERE itemid IN (SELECT itemid FROM inputevents WHERE lower(ordercategoryname) LIKE '%blood%')
), blood_events AS (
    SELECT * FROM inputevents WHERE itemid IN (SELECT itemid FROM blood_products)
), cand AS (
    SELECT e.orderid, e.subject_id, e.starttime, o.chartdate, o.result_value,
           row_number() OVER (PARTITION BY e.rowid_ ORDER BY o.chartdate DESC, o.seq_num DESC) AS rn
    FROM (SELECT *, row_number() OVER () AS rowid_ FROM blood_events) e
    LEFT JOIN omr o ON o.subject_id = e.subject_id AND o.result_name = 'Weight (Lbs)'
                   AND o.chartdate <= CAST(e.starttime AS DATE)
)
SELECT orderid, subject_id, starttime, chartdate,
       CASE WHEN regexp_full_match(trim(result_value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN CAST(trim(result_value) AS DOUBLE) END AS weight_lbs
FROM cand WHERE rn = 1
