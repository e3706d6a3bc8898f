-- The earliest quote date.
SELECT min(date) AS date FROM rate_quotes
