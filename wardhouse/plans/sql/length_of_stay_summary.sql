-- Length-of-stay statistics in hours per admission type.
SELECT admission_type, count(*) AS admissions, avg((epoch_us(dischtime) - epoch_us(admittime)) / 3600000000.0) AS avg_los_hours,
       min((epoch_us(dischtime) - epoch_us(admittime)) / 3600000000.0) AS min_los_hours, max((epoch_us(dischtime) - epoch_us(admittime)) / 3600000000.0) AS max_los_hours
FROM admissions GROUP BY 1
