-- Snapshot bodies stored at least twice.
SELECT sha256(body) AS body_sha256, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT source) AS BIGINT) AS n_sources,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM rate_snapshots WHERE body IS NOT NULL
GROUP BY body HAVING count(*) >= 2
