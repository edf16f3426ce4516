-- Blood-product event durations in whole minutes, source and rebased.
WITH blood_products AS (
    SELECT * FROM d_items
    WHERE itemid IN (SELECT itemid FROM inputevents WHERE lower(ordercategoryname) LIKE '%blood%')
), blood_events AS (
    SELECT * FROM inputevents WHERE itemid IN (SELECT itemid FROM blood_products)
)
SELECT orderid, date_sub('minute', starttime, endtime) AS source_minutes,
       date_sub('minute', (CASE WHEN month(starttime) = 2 AND day(starttime) = 29 THEN starttime - INTERVAL 1 DAY ELSE starttime END) + to_years(CAST(floor(year(CASE WHEN month(starttime) = 2 AND day(starttime) = 29 THEN starttime - INTERVAL 1 DAY ELSE starttime END) / 25) AS INTEGER) + 1927 - year(CASE WHEN month(starttime) = 2 AND day(starttime) = 29 THEN starttime - INTERVAL 1 DAY ELSE starttime END)), (CASE WHEN month(endtime) = 2 AND day(endtime) = 29 THEN endtime - INTERVAL 1 DAY ELSE endtime END) + to_years(CAST(floor(year(CASE WHEN month(endtime) = 2 AND day(endtime) = 29 THEN endtime - INTERVAL 1 DAY ELSE endtime END) / 25) AS INTEGER) + 1927 - year(CASE WHEN month(endtime) = 2 AND day(endtime) = 29 THEN endtime - INTERVAL 1 DAY ELSE endtime END))) AS rebased_minutes
FROM blood_events
