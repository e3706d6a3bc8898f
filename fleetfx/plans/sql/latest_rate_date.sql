-- The latest quote date.
SELECT max(date) AS date FROM rate_quotes
