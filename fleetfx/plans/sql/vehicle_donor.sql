-- The first complete record of each vehicle.
SELECT vin_number, incident_id AS donor_incident_id, make, year
FROM (
    SELECT vin_number, incident_id, make, year,
           row_number() OVER (PARTITION BY vin_number ORDER BY incident_id, make, year) AS rn
    FROM vehicle_incidents
    WHERE make IS NOT NULL AND year IS NOT NULL
)
WHERE rn = 1
