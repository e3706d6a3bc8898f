-- Distinct quote dates, null included.
SELECT DISTINCT date FROM rate_quotes
