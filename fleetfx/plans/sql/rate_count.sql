-- Rows of the quote history.
SELECT CAST(count(*) AS BIGINT) AS n_rows FROM rate_quotes
