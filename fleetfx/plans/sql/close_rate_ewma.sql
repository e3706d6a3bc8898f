-- Exponentially weighted moving average (alpha 0.3) of the daily closes, by recursion.
WITH RECURSIVE c AS (
    SELECT code, date, rate AS close_rate,
           row_number() OVER (PARTITION BY code ORDER BY date) AS i
    FROM (
        SELECT code, date, rate,
               row_number() OVER (PARTITION BY code, date ORDER BY quoted_at DESC, quote_id DESC) AS rn
        FROM rate_quotes WHERE code IS NOT NULL AND date IS NOT NULL AND rate IS NOT NULL AND NOT isnan(rate)
    ) WHERE rn = 1
),
e AS (
    SELECT code, date, close_rate, i, close_rate AS ewma FROM c WHERE i = 1
    UNION ALL
    SELECT c.code, c.date, c.close_rate, c.i, 0.3 * c.close_rate + 0.7 * e.ewma
    FROM c JOIN e ON c.code = e.code AND c.i = e.i + 1
)
SELECT code, date, close_rate, ewma FROM e
