-- Death rate of admissions given each blood product.
WITH blood_products AS (
    SELECT * FROM d_items
    WHERE itemid IN (SELECT itemid FROM inputevents WHERE lower(ordercategoryname) LIKE '%blood%')
), blood_events AS (
    SELECT * FROM inputevents WHERE itemid IN (SELECT itemid FROM blood_products)
), given AS (
    SELECT DISTINCT b.itemid, b.hadm_id, a.deathtime IS NOT NULL AS died
    FROM blood_events b JOIN admissions a ON a.hadm_id = b.hadm_id
)
SELECT g.itemid, p.label, count(*) AS admissions, count(*) FILTER (WHERE died) AS deaths,
       count(*) FILTER (WHERE died) / count(*) AS death_rate
FROM given g JOIN blood_products p ON p.itemid = g.itemid GROUP BY 1, 2
