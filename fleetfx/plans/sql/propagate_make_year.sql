-- Every record of usable vehicles with the donor's make and year.
WITH ranked AS (
    SELECT vin_number, make, year,
           row_number() OVER (PARTITION BY vin_number ORDER BY incident_id, make, year) AS rn
    FROM vehicle_incidents
    WHERE make IS NOT NULL AND year IS NOT NULL
),
donor AS (SELECT vin_number, make, year FROM ranked WHERE rn = 1 AND make <> '' AND year <> 0)
SELECT i.incident_id, i.incident_type, i.vin_number, d.make, i.model, d.year,
       i.incident_date, i.description
FROM vehicle_incidents i
JOIN donor d ON i.vin_number IS NOT DISTINCT FROM d.vin_number
