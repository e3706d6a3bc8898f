-- Each record as its VIN and a struct of the other seven fields.
SELECT vin_number,
       {'incident_id': incident_id, 'incident_type': incident_type, 'make': make, 'model': model,
        'year': year, 'incident_date': incident_date, 'description': description} AS record
FROM vehicle_incidents
