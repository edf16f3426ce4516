-- The 24 hours with the most packed red blood cells per admission (every window counted on its own).
WITH events AS (
    SELECT DISTINCT * FROM inputevents
    WHERE itemid IN (SELECT itemid FROM d_items WHERE label = 'Packed Red Blood Cells')
      AND itemid IN (SELECT itemid FROM inputevents WHERE lower(ordercategoryname) LIKE '%blood%')
), windows AS (
    SELECT a.hadm_id, a.starttime AS peak_start, count(*) AS peak_events, sum(b.totalamount) AS peak_ml
    FROM (SELECT DISTINCT hadm_id, starttime FROM events) a
    JOIN events b ON b.hadm_id = a.hadm_id AND b.starttime >= a.starttime AND b.starttime < a.starttime + INTERVAL 24 HOURS
    GROUP BY ALL
)
SELECT hadm_id, peak_events, peak_start, peak_ml FROM windows
QUALIFY row_number() OVER (PARTITION BY hadm_id ORDER BY peak_events DESC, peak_start) = 1
