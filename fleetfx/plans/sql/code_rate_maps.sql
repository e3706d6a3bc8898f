-- A one-entry code-to-rate map per quote row.
SELECT quote_id, CASE WHEN code IS NOT NULL THEN map([code], [rate]) END AS code_rate FROM rate_quotes
