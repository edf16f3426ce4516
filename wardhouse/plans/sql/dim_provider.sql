-- Provider dimension: one key per admitting care unit in code-point order.
WITH providers AS (
    SELECT row_number() OVER (ORDER BY careunit) AS provider_cd, 'admit' AS eventtype, careunit
    FROM (SELECT DISTINCT coalesce(careunit, 'discharge') AS careunit FROM transfers WHERE eventtype = 'admit')
)
SELECT provider_cd, eventtype, careunit FROM providers
