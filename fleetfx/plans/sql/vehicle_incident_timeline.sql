-- Each dated record with its VIN's previous record.
SELECT incident_id, vin_number, incident_type, incident_date,
       lag(incident_id) OVER w AS prev_incident_id,
       lag(incident_date) OVER w AS prev_date,
       CAST(date_diff('day', lag(incident_date) OVER w, incident_date) AS INTEGER) AS gap_days
FROM vehicle_incidents
WHERE vin_number IS NOT NULL AND incident_date IS NOT NULL
WINDOW w AS (
    PARTITION BY vin_number
    ORDER BY incident_date, incident_id, incident_type NULLS FIRST, make NULLS FIRST,
             model NULLS FIRST, year NULLS FIRST, description NULLS FIRST
)
