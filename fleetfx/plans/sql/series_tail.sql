-- The rates of the last two quotes of each code's series.
SELECT code, list_slice(l, greatest(len(l) - 1, 1), len(l)) AS tail
FROM (SELECT code, list(rate ORDER BY quoted_at, quote_id) AS l FROM rate_quotes GROUP BY code)
