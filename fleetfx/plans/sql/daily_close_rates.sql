-- The last usable quote of every code and day.
SELECT code, date, rate AS close_rate, quote_id AS close_quote_id FROM (
    SELECT code, date, rate, quote_id,
           row_number() OVER (PARTITION BY code, date ORDER BY quoted_at DESC, quote_id DESC) AS rn
    FROM rate_quotes WHERE code IS NOT NULL AND date IS NOT NULL AND rate IS NOT NULL AND NOT isnan(rate)
) WHERE rn = 1
