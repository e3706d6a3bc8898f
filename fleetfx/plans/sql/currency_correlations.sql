-- Correlation of the daily log changes of every two listed codes over their common days.
WITH c AS (
    SELECT code, date, rate FROM (
        SELECT code, date, rate, row_number() OVER (PARTITION BY code, date ORDER BY quoted_at DESC, quote_id DESC) AS rn
        FROM rate_quotes WHERE date IS NOT NULL AND rate > 0 AND isfinite(rate) AND code IN (SELECT code FROM currencies)
    ) WHERE rn = 1
),
m AS (
    SELECT t.code, t.date, ln(t.rate / y.rate) AS change FROM c t JOIN c y ON y.code = t.code AND y.date = t.date - 1
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS n_days,
       CASE WHEN stddev_pop(a.change) >= 1e-12 AND stddev_pop(b.change) >= 1e-12 THEN corr(a.change, b.change) END AS correlation
FROM m a JOIN m b ON a.date = b.date AND a.code < b.code
GROUP BY a.code, b.code HAVING count(*) >= 3
