-- The ten highest rates as rank, rate and name.
SELECT CAST(row_number() OVER (ORDER BY rate DESC NULLS LAST, code ASC NULLS LAST, date ASC NULLS LAST, quote_id ASC NULLS LAST) AS INTEGER) AS rank, rate, name
FROM rate_quotes
ORDER BY rate DESC NULLS LAST, code ASC NULLS LAST, date ASC NULLS LAST, quote_id ASC NULLS LAST
LIMIT 10
