-- Codes and days whose closes differ between sources.
WITH s AS (
    SELECT code, date, source, arg_max(rate, (quoted_at, quote_id)) AS close
    FROM rate_quotes WHERE code IS NOT NULL AND date IS NOT NULL AND rate IS NOT NULL AND NOT isnan(rate) GROUP BY code, date, source
)
SELECT code, date, CAST(count(*) AS BIGINT) AS n_sources, min(close) AS min_close, max(close) AS max_close,
       CASE WHEN min(close) <> 0 THEN (max(close) - min(close)) / min(close) END AS rel_gap
FROM s GROUP BY code, date HAVING count(*) >= 2
