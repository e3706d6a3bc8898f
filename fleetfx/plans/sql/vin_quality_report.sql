-- Rows and distinct VINs per VIN defect class.
SELECT vin_class, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT vin_number) AS BIGINT) AS n_vins
FROM (
    SELECT vin_number,
           CASE
               WHEN vin_number IS NULL THEN 'null'
               WHEN regexp_matches(vin_number, '[ \t\n\x0B\f\r]') THEN 'whitespace'
               WHEN length(vin_number) <> 17 THEN 'bad_length'
               WHEN regexp_matches(vin_number, '[a-z]') THEN 'lower_case'
               WHEN regexp_matches(vin_number, '[^A-Z0-9]|[IOQ]') THEN 'bad_char'
               WHEN vin_number = repeat(left(vin_number, 1), 17) THEN 'placeholder'
               ELSE 'ok'
           END AS vin_class
    FROM vehicle_incidents
)
GROUP BY vin_class
