-- VINs whose complete records carry at least two (make, year) pairs.
WITH c AS (
    SELECT vin_number, make, year, incident_id
    FROM vehicle_incidents
    WHERE vin_number IS NOT NULL AND make IS NOT NULL AND year IS NOT NULL
),
d AS (
    SELECT vin_number, make, year,
           row_number() OVER (PARTITION BY vin_number ORDER BY incident_id, make, year) AS rn
    FROM c
),
p AS (SELECT vin_number, count(DISTINCT (make, year)) AS n_pairs FROM c GROUP BY vin_number)
SELECT p.vin_number, CAST(p.n_pairs AS BIGINT) AS n_pairs, d.make AS donor_make, d.year AS donor_year
FROM p JOIN d ON p.vin_number = d.vin_number AND d.rn = 1
WHERE p.n_pairs >= 2
