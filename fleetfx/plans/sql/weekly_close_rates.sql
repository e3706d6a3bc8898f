-- Closes on the last seven dates ending at the latest usable date.
WITH u AS (SELECT * FROM rate_quotes WHERE code IS NOT NULL AND date IS NOT NULL AND rate IS NOT NULL AND NOT isnan(rate)),
c AS (
    SELECT code, date, rate,
           row_number() OVER (PARTITION BY code, date ORDER BY quoted_at DESC, quote_id DESC) AS rn
    FROM u
)
SELECT code, date, rate AS close_rate FROM c
WHERE rn = 1 AND date >= (SELECT max(date) FROM u) - INTERVAL 6 DAY
