-- Distinct quotes, late quotes and their share per source and date.
WITH q AS (SELECT DISTINCT quote_id, source, date, quoted_at, received_at FROM rate_quotes)
SELECT source, date, CAST(count(*) AS BIGINT) AS n_quotes,
       CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(quoted_at) > 3600000000) AS BIGINT) AS n_late,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(quoted_at) > 3600000000) / count(*) AS late_share
FROM q GROUP BY source, date
