-- Dense row keys of infusion rows in (starttime, orderid) order.
SELECT row_number() OVER (ORDER BY starttime, orderid) AS row_key, orderid, hadm_id, itemid, starttime
FROM inputevents
