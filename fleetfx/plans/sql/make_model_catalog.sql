-- Distinct make, model and year combinations with their spread.
SELECT make, model, year,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT vin_number) AS BIGINT) AS n_vins,
       min(incident_date) AS first_date,
       max(incident_date) AS last_date
FROM vehicle_incidents
WHERE make IS NOT NULL
GROUP BY make, model, year
