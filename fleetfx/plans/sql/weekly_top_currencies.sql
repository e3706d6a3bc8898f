-- Codes ranked by their latest close over the last week.
WITH u AS (SELECT * FROM rate_quotes WHERE code IS NOT NULL AND date IS NOT NULL AND rate IS NOT NULL AND NOT isnan(rate)),
c AS (
    SELECT code, date, rate,
           row_number() OVER (PARTITION BY code, date ORDER BY quoted_at DESC, quote_id DESC) AS rn
    FROM u
),
w AS (SELECT code, date, rate FROM c WHERE rn = 1 AND date >= (SELECT max(date) FROM u) - INTERVAL 6 DAY),
l AS (
    SELECT code, date AS close_date, rate AS close_rate,
           row_number() OVER (PARTITION BY code ORDER BY date DESC) AS rn
    FROM w
)
SELECT CAST(row_number() OVER (ORDER BY close_rate DESC, code) AS INTEGER) AS rank, code, close_date, close_rate
FROM l WHERE rn = 1
ORDER BY close_rate DESC, code LIMIT 10
