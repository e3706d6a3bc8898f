-- Each code's eleven highest rates.
SELECT * FROM (
    SELECT CAST(row_number() OVER (PARTITION BY code ORDER BY rate DESC NULLS LAST, date ASC NULLS LAST, quote_id ASC NULLS LAST) AS INTEGER) AS row,
           *
    FROM rate_quotes
) WHERE row <= 11
