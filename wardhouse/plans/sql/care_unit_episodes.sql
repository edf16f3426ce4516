-- Runs of consecutive time in one care unit per admission.
WITH moves AS (
    SELECT DISTINCT hadm_id, transfer_id, careunit, intime, outtime FROM transfers
    WHERE hadm_id IS NOT NULL AND eventtype IN ('admit', 'transfer')
), marked AS (
    SELECT *, CASE WHEN lag(transfer_id) OVER w IS NULL OR lag(careunit) OVER w IS DISTINCT FROM careunit
                   THEN 1 ELSE 0 END AS st
    FROM moves WINDOW w AS (PARTITION BY hadm_id ORDER BY intime, transfer_id, outtime NULLS FIRST, careunit NULLS FIRST)
), numbered AS (
    SELECT *, sum(st) OVER (PARTITION BY hadm_id ORDER BY intime, transfer_id, outtime NULLS FIRST, careunit NULLS FIRST ROWS UNBOUNDED PRECEDING) AS ep
    FROM marked
)
SELECT hadm_id, CAST(ep AS INTEGER) AS episode_no,
       arg_min_null(careunit, (intime, transfer_id, coalesce(outtime, TIMESTAMP '0001-01-01'), coalesce(careunit, ''))) AS careunit,
       min(intime) AS start_time,
       arg_max_null(outtime, (intime, transfer_id, coalesce(outtime, TIMESTAMP '0001-01-01'), coalesce(careunit, ''))) AS end_time,
       count(*) AS movements
FROM numbered GROUP BY 1, 2
