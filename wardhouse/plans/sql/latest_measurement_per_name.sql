-- Latest value per admission and measurement name in the look-back.
WITH paired AS (
    SELECT a.hadm_id, o.result_name, o.chartdate, o.seq_num, o.result_value,
           row_number() OVER (PARTITION BY a.hadm_id, o.result_name ORDER BY o.chartdate DESC, o.seq_num DESC) AS rn
    FROM admissions a JOIN omr o ON o.subject_id = a.subject_id AND CAST(o.chartdate AS TIMESTAMP) BETWEEN a.admittime - INTERVAL 2 YEAR AND a.dischtime
)
SELECT hadm_id, result_name, chartdate, seq_num, result_value FROM paired WHERE rn = 1
