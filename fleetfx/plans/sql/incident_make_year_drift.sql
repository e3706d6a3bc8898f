-- Vehicles whose complete records disagree with the donor's make and year.
WITH c AS (
    SELECT vin_number, incident_id, make, year FROM vehicle_incidents
    WHERE vin_number IS NOT NULL AND make IS NOT NULL AND year IS NOT NULL
),
d AS (
    SELECT vin_number, make AS donor_make, year AS donor_year FROM (
        SELECT *, row_number() OVER (PARTITION BY vin_number ORDER BY incident_id, make, year) AS rn FROM c
    ) WHERE rn = 1
),
x AS (
    SELECT c.*, d.donor_make, d.donor_year,
           row_number() OVER (PARTITION BY c.vin_number ORDER BY c.incident_id, c.make, c.year) AS rn,
           count(*) OVER (PARTITION BY c.vin_number) AS n
    FROM c JOIN d ON c.vin_number = d.vin_number
    WHERE c.make <> d.donor_make OR c.year <> d.donor_year
)
SELECT vin_number, donor_make, donor_year, incident_id AS first_incident_id, make AS first_make,
       year AS first_year, CAST(n AS BIGINT) AS n_disagreeing
FROM x WHERE rn = 1
