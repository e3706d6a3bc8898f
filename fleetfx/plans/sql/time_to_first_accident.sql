-- Days from each VIN's first sale to its first accident on or after it.
WITH r AS (
    SELECT * FROM vehicle_incidents WHERE vin_number IS NOT NULL AND incident_date IS NOT NULL
),
s AS (SELECT vin_number, min(incident_date) AS first_sale_date FROM r WHERE incident_type = 'I' GROUP BY 1)
SELECT s.vin_number, s.first_sale_date, min(r.incident_date) AS first_accident_date,
       CAST(date_diff('day', s.first_sale_date, min(r.incident_date)) AS INTEGER) AS days_to_accident
FROM s JOIN r ON r.vin_number = s.vin_number
WHERE r.incident_type = 'A' AND r.incident_date >= s.first_sale_date
GROUP BY s.vin_number, s.first_sale_date
