-- The ten greatest quote rows comparing all columns in table order.
SELECT CAST(row_number() OVER (ORDER BY currency DESC NULLS LAST, code DESC NULLS LAST, rate DESC NULLS LAST,
            date DESC NULLS LAST, name DESC NULLS LAST, quoted_at DESC NULLS LAST, quote_id DESC NULLS LAST,
            source DESC NULLS LAST, received_at DESC NULLS LAST) AS INTEGER) AS rank, *
FROM rate_quotes
ORDER BY currency DESC NULLS LAST, code DESC NULLS LAST, rate DESC NULLS LAST, date DESC NULLS LAST,
         name DESC NULLS LAST, quoted_at DESC NULLS LAST, quote_id DESC NULLS LAST,
         source DESC NULLS LAST, received_at DESC NULLS LAST
LIMIT 10
