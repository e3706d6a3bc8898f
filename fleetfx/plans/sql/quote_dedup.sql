-- One row per distinct quote id.
SELECT DISTINCT quote_id, currency, code, rate, date, name, quoted_at, source, received_at FROM rate_quotes
