-- Canonical VINs written in at least two raw spellings.
WITH v AS (
    SELECT vin_number, upper(regexp_replace(vin_number, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS canonical_vin
    FROM vehicle_incidents WHERE vin_number IS NOT NULL
)
SELECT canonical_vin, CAST(count(DISTINCT vin_number) AS BIGINT) AS n_variants,
       CAST(count(*) AS BIGINT) AS n_rows,
       list_sort(list(DISTINCT vin_number)) AS variants
FROM v GROUP BY canonical_vin HAVING count(DISTINCT vin_number) >= 2
