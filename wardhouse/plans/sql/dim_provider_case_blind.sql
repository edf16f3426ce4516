-- Providers merged under a case- and trailing-space-blind comparison.
WITH units AS (
    SELECT DISTINCT coalesce(careunit, 'discharge') AS careunit FROM transfers WHERE eventtype = 'admit'
), folded AS (
    SELECT regexp_replace(lower(careunit), ' +$', '') AS f, min(careunit) AS careunit, count(*) AS variants
    FROM units GROUP BY 1
)
SELECT row_number() OVER (ORDER BY f) AS provider_cd, 'admit' AS eventtype, careunit, variants FROM folded
