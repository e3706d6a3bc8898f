-- Daily closing ratio of pegged currencies to their anchors, flagging moves.
WITH c AS (
    SELECT code, date, rate AS close_rate FROM (
        SELECT code, date, rate,
               row_number() OVER (PARTITION BY code, date ORDER BY quoted_at DESC, quote_id DESC) AS rn
        FROM rate_quotes WHERE code IS NOT NULL AND date IS NOT NULL AND rate IS NOT NULL AND NOT isnan(rate)
    ) WHERE rn = 1
),
p AS (SELECT code, peg_code FROM currencies WHERE peg_code IS NOT NULL),
j AS (
    SELECT c.code, p.peg_code, c.date, c.close_rate,
           CASE WHEN p.peg_code = 'USD' THEN 1.0 ELSE a.close_rate END AS anchor_close
    FROM c JOIN p ON c.code = p.code
    LEFT JOIN c a ON a.code = p.peg_code AND a.date = c.date
),
r AS (
    SELECT code, peg_code, date,
           CASE WHEN anchor_close <> 0 THEN close_rate / anchor_close END AS ratio
    FROM j WHERE anchor_close IS NOT NULL
)
SELECT code, peg_code, date, ratio,
       coalesce(abs(ratio - lag(ratio) OVER w) > 1e-9 * abs(lag(ratio) OVER w), false) AS moved
FROM r
WINDOW w AS (PARTITION BY code ORDER BY date)
