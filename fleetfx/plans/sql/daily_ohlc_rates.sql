-- Open, high, low, close and distinct quotes per code and day.
SELECT code, date,
       arg_min(rate, (quoted_at, quote_id)) AS open_rate,
       max(rate) AS high_rate, min(rate) AS low_rate,
       arg_max(rate, (quoted_at, quote_id)) AS close_rate,
       CAST(count(DISTINCT quote_id) AS BIGINT) AS n_quotes
FROM rate_quotes WHERE code IS NOT NULL AND date IS NOT NULL AND rate IS NOT NULL AND NOT isnan(rate) GROUP BY code, date
