-- Late quotes and the worst delay per code and day.
WITH q AS (SELECT DISTINCT quote_id, code, date, quoted_at, received_at FROM rate_quotes),
d AS (SELECT *, epoch_us(received_at) - epoch_us(quoted_at) AS delay FROM q)
SELECT code, date, CAST(count(*) AS BIGINT) AS n_quotes,
       CAST(count(*) FILTER (WHERE delay > 3600000000) AS BIGINT) AS n_late,
       CAST(max(trunc(delay / 1000)) AS BIGINT) AS max_delay_ms
FROM d GROUP BY code, date
