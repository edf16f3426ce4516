-- Text values that differ only in case or trailing spaces.
SELECT 'd_items' AS table_name, 'label' AS column_name, regexp_replace(lower(label), ' +$', '') AS folded_value,
       count(DISTINCT label) AS variants, count(*) AS rows
FROM d_items WHERE label IS NOT NULL GROUP BY 3 HAVING count(DISTINCT label) >= 2
UNION ALL
SELECT 'transfers' AS table_name, 'careunit' AS column_name, regexp_replace(lower(careunit), ' +$', '') AS folded_value,
       count(DISTINCT careunit) AS variants, count(*) AS rows
FROM transfers WHERE careunit IS NOT NULL GROUP BY 3 HAVING count(DISTINCT careunit) >= 2
UNION ALL
SELECT 'inputevents' AS table_name, 'ordercategoryname' AS column_name, regexp_replace(lower(ordercategoryname), ' +$', '') AS folded_value,
       count(DISTINCT ordercategoryname) AS variants, count(*) AS rows
FROM inputevents WHERE ordercategoryname IS NOT NULL GROUP BY 3 HAVING count(DISTINCT ordercategoryname) >= 2
UNION ALL
SELECT 'omr' AS table_name, 'result_name' AS column_name, regexp_replace(lower(result_name), ' +$', '') AS folded_value,
       count(DISTINCT result_name) AS variants, count(*) AS rows
FROM omr WHERE result_name IS NOT NULL GROUP BY 3 HAVING count(DISTINCT result_name) >= 2
UNION ALL
SELECT 'diagnoses_icd' AS table_name, 'icd_code' AS column_name, regexp_replace(lower(icd_code), ' +$', '') AS folded_value,
       count(DISTINCT icd_code) AS variants, count(*) AS rows
FROM diagnoses_icd WHERE icd_code IS NOT NULL GROUP BY 3 HAVING count(DISTINCT icd_code) >= 2
