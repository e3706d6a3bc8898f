-- Element one (zero-based) of each code's series.
SELECT code,
       CASE WHEN count(*) > 1 THEN list(quote_id ORDER BY quoted_at, quote_id)[2] END AS nth_quote_id,
       CASE WHEN count(*) > 1 THEN list(rate ORDER BY quoted_at, quote_id)[2] END AS nth_rate
FROM rate_quotes GROUP BY code
