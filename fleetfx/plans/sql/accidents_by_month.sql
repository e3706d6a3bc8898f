-- Accidents and distinct VINs per month of the incident date.
SELECT strftime(incident_date, '%Y-%m') AS month,
       CAST(count(*) AS BIGINT) AS n_accidents,
       CAST(count(DISTINCT vin_number) AS BIGINT) AS n_vins
FROM vehicle_incidents
WHERE incident_type = 'A' AND incident_date IS NOT NULL
GROUP BY 1
