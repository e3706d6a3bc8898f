-- The per-vehicle accident report as make_year,accident_count lines.
WITH ranked AS (
    SELECT vin_number, make, year,
           row_number() OVER (PARTITION BY vin_number ORDER BY incident_id, make, year) AS rn
    FROM vehicle_incidents
    WHERE make IS NOT NULL AND year IS NOT NULL
),
donor AS (SELECT vin_number, make, year FROM ranked WHERE rn = 1),
acc AS (SELECT vin_number, count(*) AS n FROM vehicle_incidents WHERE incident_type = 'A' GROUP BY vin_number)
SELECT donor.make || '-' || CAST(donor.year AS VARCHAR) || ',' || CAST(acc.n AS VARCHAR) AS value
FROM donor JOIN acc ON donor.vin_number IS NOT DISTINCT FROM acc.vin_number
WHERE donor.make <> '' AND donor.year <> 0
