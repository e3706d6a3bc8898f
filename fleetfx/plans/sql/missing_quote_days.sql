-- Listed codes and dates in the history's span without a usable quote.
WITH u AS (SELECT * FROM rate_quotes WHERE code IS NOT NULL AND date IS NOT NULL AND rate IS NOT NULL AND NOT isnan(rate)),
span AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM u)
SELECT c.code, s.date FROM currencies c, span s
WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.code = c.code AND u.date = s.date)
