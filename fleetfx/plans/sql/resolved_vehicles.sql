-- Vehicles with a usable donor and their record counts.
WITH ranked AS (
    SELECT vin_number, make, year,
           row_number() OVER (PARTITION BY vin_number ORDER BY incident_id, make, year) AS rn
    FROM vehicle_incidents
    WHERE make IS NOT NULL AND year IS NOT NULL
),
donor AS (SELECT vin_number, make, year FROM ranked WHERE rn = 1 AND make <> '' AND year <> 0),
n AS (SELECT vin_number, count(*) AS n_records FROM vehicle_incidents GROUP BY vin_number)
SELECT d.vin_number, d.make, d.year, CAST(n.n_records AS BIGINT) AS n_records
FROM donor d JOIN n ON d.vin_number IS NOT DISTINCT FROM n.vin_number
