-- The ten VINs with the most accident rows.
SELECT CAST(row_number() OVER (ORDER BY n DESC, vin_number) AS INTEGER) AS rank,
       vin_number, CAST(n AS BIGINT) AS n_accidents
FROM (
    SELECT vin_number, count(*) AS n FROM vehicle_incidents
    WHERE vin_number IS NOT NULL AND incident_type = 'A'
    GROUP BY vin_number
)
ORDER BY n DESC, vin_number
LIMIT 10
