-- Dictionary items given at least once under a blood order category.
WITH blood_products AS (
    SELECT * FROM d_items
    WHERE itemid IN (SELECT itemid FROM inputevents WHERE lower(ordercategoryname) LIKE '%blood%')
)
SELECT * FROM blood_products
