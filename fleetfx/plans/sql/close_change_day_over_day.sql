-- Each close against the code's previous quoted day.
WITH c AS (
    SELECT code, date, rate AS close_rate FROM (
        SELECT code, date, rate,
               row_number() OVER (PARTITION BY code, date ORDER BY quoted_at DESC, quote_id DESC) AS rn
        FROM rate_quotes WHERE code IS NOT NULL AND date IS NOT NULL AND rate IS NOT NULL AND NOT isnan(rate)
    ) WHERE rn = 1
),
p AS (
    SELECT code, date, close_rate,
           lag(date) OVER (PARTITION BY code ORDER BY date) AS prev_date,
           lag(close_rate) OVER (PARTITION BY code ORDER BY date) AS prev_close
    FROM c
)
SELECT code, date, close_rate, prev_date, prev_close, close_rate - prev_close AS change,
       CASE WHEN prev_close <> 0 THEN (close_rate - prev_close) / prev_close END AS pct_change
FROM p
