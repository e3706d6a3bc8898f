-- Runs of at least two consecutive dates without a usable quote, per listed code.
WITH u AS (SELECT * FROM rate_quotes WHERE code IS NOT NULL AND date IS NOT NULL AND rate IS NOT NULL AND NOT isnan(rate)),
span AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM u),
m AS (
    SELECT c.code, s.date FROM currencies c, span s
    WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.code = c.code AND u.date = s.date)
),
i AS (SELECT code, date, date - CAST(row_number() OVER (PARTITION BY code ORDER BY date) AS INTEGER) AS grp FROM m)
SELECT code, min(date) AS first_date, max(date) AS last_date, CAST(count(*) AS BIGINT) AS n_days
FROM i GROUP BY code, grp HAVING count(*) >= 2
