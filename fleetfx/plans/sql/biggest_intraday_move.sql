-- Per date, the code with the largest high minus low.
SELECT date, code, low, high, spread FROM (
    SELECT date, code, low, high, high - low AS spread,
           row_number() OVER (PARTITION BY date ORDER BY high - low DESC, code) AS rn
    FROM (SELECT code, date, min(rate) AS low, max(rate) AS high FROM rate_quotes WHERE code IS NOT NULL AND date IS NOT NULL AND rate IS NOT NULL AND NOT isnan(rate) GROUP BY code, date)
) WHERE rn = 1
