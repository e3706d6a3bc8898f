-- Share of each make's vehicles without an accident so far, by days since the first sale.
WITH donors AS (
    SELECT vin_number, make, year FROM (
        SELECT *, row_number() OVER (PARTITION BY vin_number ORDER BY incident_id, make, year) AS rn
        FROM vehicle_incidents WHERE vin_number IS NOT NULL AND make IS NOT NULL AND year IS NOT NULL
    ) WHERE rn = 1 AND make <> '' AND year <> 0
),
sales AS (
    SELECT vin_number, min(incident_date) AS sold FROM vehicle_incidents WHERE incident_type = 'I' GROUP BY vin_number
),
seen AS (
    SELECT s.vin_number, s.sold, max(i.incident_date) AS last_seen,
           min(CASE WHEN i.incident_type = 'A' AND i.incident_date >= s.sold THEN i.incident_date END) AS accident
    FROM sales s JOIN vehicle_incidents i USING (vin_number)
    WHERE s.sold IS NOT NULL GROUP BY s.vin_number, s.sold
),
v AS (
    SELECT make, coalesce(accident, last_seen) - sold AS day, accident IS NOT NULL AS had_accident
    FROM seen JOIN donors USING (vin_number)
),
days AS (
    SELECT make, day, count(*) AS n_accidents FROM v WHERE had_accident GROUP BY make, day
),
risk AS (
    SELECT d.make, d.day, d.n_accidents, count(*) AS n_at_risk
    FROM days d JOIN v ON v.make = d.make AND v.day >= d.day GROUP BY d.make, d.day, d.n_accidents
)
SELECT r.make, r.day, r.n_at_risk, r.n_accidents,
       (SELECT product(1 - p.n_accidents / p.n_at_risk) FROM risk p WHERE p.make = r.make AND p.day <= r.day) AS accident_free
FROM risk r
