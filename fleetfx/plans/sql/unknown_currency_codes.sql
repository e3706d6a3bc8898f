-- Quoted codes that are not listed exactly.
SELECT code, CAST(count(*) AS BIGINT) AS n_rows, min(quoted_at) AS first_quoted_at
FROM rate_quotes q
WHERE code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM currencies c WHERE c.code = q.code)
GROUP BY code
