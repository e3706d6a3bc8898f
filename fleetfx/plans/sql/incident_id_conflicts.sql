-- Incident ids that occur with different contents.
SELECT incident_id, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions
FROM (
    SELECT incident_id, incident_type, vin_number, make, model, year, incident_date, description,
           count(*) AS n
    FROM vehicle_incidents
    GROUP BY ALL
)
GROUP BY incident_id
HAVING count(*) >= 2
