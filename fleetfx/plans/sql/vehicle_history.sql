-- Each VIN's records as one list sorted by every field, nulls first.
SELECT vin_number, CAST(count(*) AS BIGINT) AS n_records,
       list({'incident_id': incident_id, 'incident_type': incident_type, 'make': make, 'model': model,
             'year': year, 'incident_date': incident_date, 'description': description}
            ORDER BY incident_id NULLS FIRST, incident_type NULLS FIRST, make NULLS FIRST, model NULLS FIRST,
                     year NULLS FIRST, incident_date NULLS FIRST, description NULLS FIRST) AS records
FROM vehicle_incidents GROUP BY vin_number
