-- Each code's first five quotes in quote order and its full count.
SELECT code, CAST(count(*) AS BIGINT) AS n_quotes,
       list_slice(list({'quoted_at': quoted_at, 'quote_id': quote_id, 'rate': rate} ORDER BY quoted_at, quote_id), 1, 5) AS series
FROM rate_quotes GROUP BY code
