-- Records carrying both make and year.
SELECT * FROM vehicle_incidents WHERE make IS NOT NULL AND year IS NOT NULL
