-- Sample standard deviation of daily log changes of the close per code and month.
WITH c AS (
    SELECT code, date, rate AS close_rate FROM (
        SELECT code, date, rate,
               row_number() OVER (PARTITION BY code, date ORDER BY quoted_at DESC, quote_id DESC) AS rn
        FROM rate_quotes WHERE code IS NOT NULL AND date IS NOT NULL AND rate IS NOT NULL AND NOT isnan(rate)
    ) WHERE rn = 1
),
p AS (SELECT code, date, close_rate, lag(close_rate) OVER (PARTITION BY code ORDER BY date) AS prev_close FROM c)
SELECT code, strftime(date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS n_returns,
       stddev_samp(ln(close_rate / prev_close)) AS volatility
FROM p WHERE prev_close > 0 AND close_rate > 0
GROUP BY 1, 2 HAVING count(*) >= 2
