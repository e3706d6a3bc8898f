-- Records of type exactly A.
SELECT * FROM vehicle_incidents WHERE incident_type = 'A'
