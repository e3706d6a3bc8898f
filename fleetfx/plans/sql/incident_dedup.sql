-- One row per distinct full incident row.
SELECT DISTINCT * FROM vehicle_incidents
