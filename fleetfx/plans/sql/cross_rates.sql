-- Daily cross rates against the listed currency with the smallest numeric code.
WITH c AS (
    SELECT code, date, rate AS close_rate FROM (
        SELECT code, date, rate,
               row_number() OVER (PARTITION BY code, date ORDER BY quoted_at DESC, quote_id DESC) AS rn
        FROM rate_quotes WHERE code IS NOT NULL AND date IS NOT NULL AND rate IS NOT NULL AND NOT isnan(rate)
    ) WHERE rn = 1
),
b AS (SELECT code FROM currencies ORDER BY numeric_code, code LIMIT 1),
bc AS (SELECT date, close_rate AS base_close FROM c WHERE code = (SELECT code FROM b))
SELECT c.date, c.code, (SELECT code FROM b) AS base_code,
       CASE WHEN bc.base_close <> 0 THEN c.close_rate / bc.base_close END AS cross_rate
FROM c JOIN bc ON c.date = bc.date
WHERE c.code <> (SELECT code FROM b)
