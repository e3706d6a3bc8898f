-- Spans between consecutive sale dates of each VIN, with accidents and repairs inside.
WITH r AS (SELECT * FROM vehicle_incidents WHERE vin_number IS NOT NULL AND incident_date IS NOT NULL),
s AS (
    SELECT vin_number, incident_date AS owned_from, min(incident_id) AS sale_id, count(*) AS n_sales
    FROM r WHERE incident_type = 'I' GROUP BY 1, 2
),
sp AS (
    SELECT *, row_number() OVER (PARTITION BY vin_number ORDER BY owned_from) AS span_no,
           lead(owned_from) OVER (PARTITION BY vin_number ORDER BY owned_from) AS owned_to
    FROM s
)
SELECT sp.vin_number, CAST(sp.span_no AS INTEGER) AS span_no, sp.owned_from, sp.owned_to, sp.sale_id,
       CAST(sp.n_sales AS BIGINT) AS n_sales,
       CAST((SELECT count(*) FROM r WHERE r.vin_number = sp.vin_number AND r.incident_type = 'A'
              AND r.incident_date >= sp.owned_from AND (sp.owned_to IS NULL OR r.incident_date < sp.owned_to)) AS BIGINT) AS n_accidents,
       CAST((SELECT count(*) FROM r WHERE r.vin_number = sp.vin_number AND r.incident_type = 'R'
              AND r.incident_date >= sp.owned_from AND (sp.owned_to IS NULL OR r.incident_date < sp.owned_to)) AS BIGINT) AS n_repairs
FROM sp
