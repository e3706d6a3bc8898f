-- Exact nearest-rank median and 99th percentile delay per source.
WITH q AS (SELECT DISTINCT quote_id, source, quoted_at, received_at FROM rate_quotes),
d AS (SELECT source, epoch_us(received_at) - epoch_us(quoted_at) AS delay FROM q)
SELECT source, CAST(count(*) AS BIGINT) AS n_quotes,
       CAST(quantile_disc(delay, 0.5) AS BIGINT) AS p50_delay_us,
       CAST(quantile_disc(delay, 0.99) AS BIGINT) AS p99_delay_us
FROM d GROUP BY source
