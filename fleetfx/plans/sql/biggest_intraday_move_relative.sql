-- Per date, the code with the largest move relative to its low.
SELECT date, code, low, high, spread_rel FROM (
    SELECT date, code, low, high, spread_rel,
           row_number() OVER (PARTITION BY date ORDER BY spread_rel DESC NULLS LAST, code) AS rn
    FROM (
        SELECT code, date, min(rate) AS low, max(rate) AS high,
               CASE WHEN min(rate) <> 0 THEN (max(rate) - min(rate)) / min(rate) END AS spread_rel
        FROM rate_quotes WHERE code IS NOT NULL AND date IS NOT NULL AND rate IS NOT NULL AND NOT isnan(rate) GROUP BY code, date
    )
) WHERE rn = 1
