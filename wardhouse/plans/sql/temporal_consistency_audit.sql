-- Rows whose times contradict each other, per rule.
SELECT 'discharge_before_admit' AS rule, 'admissions' AS table_name, count(*) FILTER (WHERE dischtime < admittime) AS rows FROM admissions
UNION ALL SELECT 'death_outside_stay', 'admissions', count(*) FILTER (WHERE deathtime IS NOT NULL AND NOT (deathtime BETWEEN admittime AND dischtime)) FROM admissions
UNION ALL SELECT 'ed_out_before_in', 'admissions', count(*) FILTER (WHERE edouttime < edregtime) FROM admissions
UNION ALL SELECT 'transfer_out_before_in', 'transfers', count(*) FILTER (WHERE outtime < intime) FROM transfers
UNION ALL SELECT 'icu_outside_stay', 'icustays', count(*) FILTER (WHERE i.intime < a.admittime OR i.outtime > a.dischtime)
          FROM icustays i JOIN (SELECT DISTINCT hadm_id, admittime, dischtime FROM admissions) a ON a.hadm_id = i.hadm_id
UNION ALL SELECT 'infusion_ends_before_start', 'inputevents', count(*) FILTER (WHERE endtime < starttime) FROM inputevents
UNION ALL SELECT 'stored_before_end', 'inputevents', count(*) FILTER (WHERE storetime < endtime) FROM inputevents
