-- The make-year label of every usable vehicle.
SELECT vin_number, make || '-' || CAST(year AS VARCHAR) AS make_year
FROM (
    SELECT vin_number, make, year,
           row_number() OVER (PARTITION BY vin_number ORDER BY incident_id, make, year) AS rn
    FROM vehicle_incidents
    WHERE make IS NOT NULL AND year IS NOT NULL
)
WHERE rn = 1 AND make <> '' AND year <> 0
