-- The ten highest rates as one code-to-rate map; a repeated code keeps its lowest rate.
WITH t AS (
    SELECT code, rate FROM rate_quotes
    ORDER BY rate DESC NULLS LAST, code ASC NULLS LAST, date ASC NULLS LAST, quote_id ASC NULLS LAST
    LIMIT 10
),
m AS (SELECT code, min(rate) AS rate FROM t WHERE code IS NOT NULL GROUP BY code)
SELECT map_from_entries(coalesce(list((code, rate)), [])) AS top_rates FROM m
