-- Bad rates per source and currency.
SELECT source, currency,
       CAST(count(*) FILTER (WHERE rate IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE isnan(rate)) AS BIGINT) AS n_nan,
       CAST(count(*) FILTER (WHERE NOT isnan(rate) AND rate <= 0) AS BIGINT) AS n_nonpositive,
       CAST(count(*) AS BIGINT) AS n_rows
FROM rate_quotes GROUP BY source, currency
HAVING count(*) FILTER (WHERE rate IS NULL OR isnan(rate) OR rate <= 0) > 0
