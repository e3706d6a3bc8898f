-- Each accident with the first repair of its VIN within thirty days.
WITH r AS (
    SELECT DISTINCT * FROM vehicle_incidents
    WHERE vin_number IS NOT NULL AND incident_date IS NOT NULL
),
acc AS (SELECT *, row_number() OVER () AS acc_key FROM r WHERE incident_type = 'A'),
rep AS (SELECT * FROM r WHERE incident_type = 'R'),
m AS (
    SELECT acc.acc_key, acc.incident_id AS accident_id, acc.vin_number,
           acc.incident_date AS accident_date, rep.incident_id AS repair_id,
           rep.incident_date AS repair_date,
           row_number() OVER (PARTITION BY acc.acc_key
                              ORDER BY rep.incident_date, rep.incident_id) AS rn
    FROM acc
    LEFT JOIN rep
      ON rep.vin_number = acc.vin_number
     AND rep.incident_date >= acc.incident_date
     AND rep.incident_date <= acc.incident_date + INTERVAL 30 DAY
)
SELECT accident_id, vin_number, accident_date, repair_id,
       CAST(date_diff('day', accident_date, repair_date) AS INTEGER) AS days_to_repair
FROM m WHERE rn = 1
