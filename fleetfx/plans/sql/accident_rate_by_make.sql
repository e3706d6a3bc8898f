-- Usable vehicles, their accidents and accidents per vehicle, per donor make.
WITH ranked AS (
    SELECT vin_number, make, year,
           row_number() OVER (PARTITION BY vin_number ORDER BY incident_id, make, year) AS rn
    FROM vehicle_incidents
    WHERE make IS NOT NULL AND year IS NOT NULL
),
donor AS (SELECT vin_number, make FROM ranked WHERE rn = 1 AND make <> '' AND year <> 0),
acc AS (
    SELECT vin_number, count(*) FILTER (WHERE incident_type = 'A') AS n
    FROM vehicle_incidents GROUP BY vin_number
)
SELECT d.make, CAST(count(*) AS BIGINT) AS n_vehicles, CAST(sum(acc.n) AS BIGINT) AS n_accidents,
       sum(acc.n) / count(*) AS accidents_per_vehicle
FROM donor d JOIN acc ON d.vin_number IS NOT DISTINCT FROM acc.vin_number
GROUP BY d.make
