-- Listed currencies without a usable quote in the last three dates.
WITH u AS (SELECT * FROM rate_quotes WHERE code IS NOT NULL AND date IS NOT NULL AND rate IS NOT NULL AND NOT isnan(rate)),
l AS (SELECT code, max(date) AS last_date FROM u GROUP BY code),
a AS (SELECT max(date) AS as_of FROM u)
SELECT c.code, l.last_date, CAST(date_diff('day', l.last_date, a.as_of) AS INTEGER) AS days_stale
FROM currencies c LEFT JOIN l ON l.code = c.code, a
WHERE l.last_date IS NULL OR l.last_date < a.as_of - INTERVAL 2 DAY
