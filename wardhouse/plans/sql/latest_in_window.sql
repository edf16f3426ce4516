-- Latest chart date in each admission's look-back and the results on it.
WITH latest AS (
    SELECT a.hadm_id, a.subject_id, max(o.chartdate) AS latest_chartdate
    FROM admissions a JOIN omr o ON o.subject_id = a.subject_id AND CAST(o.chartdate AS TIMESTAMP) BETWEEN a.admittime - INTERVAL 2 YEAR AND a.dischtime
    GROUP BY 1, 2
)
SELECT l.hadm_id, l.subject_id, l.latest_chartdate, count(*) AS results_on_date
FROM latest l JOIN omr o ON o.subject_id = l.subject_id AND o.chartdate = l.latest_chartdate
GROUP BY 1, 2, 3
