-- Admissions paired with measurements in their look-back window.
SELECT a.hadm_id, a.subject_id, o.chartdate, o.seq_num, o.result_name, o.result_value
FROM admissions a JOIN omr o ON o.subject_id = a.subject_id AND CAST(o.chartdate AS TIMESTAMP) BETWEEN a.admittime - INTERVAL 2 YEAR AND a.dischtime
