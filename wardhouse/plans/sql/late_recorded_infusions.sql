-- Recording delay distribution of infusion rows.
SELECT bucket AS lag_bucket, count(*) AS rows, max(h) AS max_lag_hours FROM (
    SELECT CASE WHEN storetime IS NULL THEN 'missing' WHEN storetime < endtime THEN 'negative'
                WHEN (epoch_us(storetime) - epoch_us(endtime)) / 3600000000.0 < 1 THEN 'under_1h'
                WHEN (epoch_us(storetime) - epoch_us(endtime)) / 3600000000.0 < 6 THEN '1h_to_6h'
                WHEN (epoch_us(storetime) - epoch_us(endtime)) / 3600000000.0 < 24 THEN '6h_to_24h' ELSE 'over_24h' END AS bucket,
           (epoch_us(storetime) - epoch_us(endtime)) / 3600000000.0 AS h
    FROM inputevents) GROUP BY 1
