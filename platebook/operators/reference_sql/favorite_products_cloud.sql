WITH stops AS (SELECT DISTINCT word FROM stop_words WHERE lang = 'fr'), toks AS (
  SELECT export_id, unnest(regexp_extract_all(lower(coalesce(item_name, '')), '[a-z0-9_]+')) AS token FROM eats_order_details
), cloud AS (
  SELECT export_id, token, count(*) AS occurrences FROM toks
  WHERE token NOT IN (SELECT word FROM stops) AND regexp_matches(token, '^[a-z]') AND length(token) > 3
  GROUP BY 1, 2
)
SELECT export_id, token, occurrences FROM cloud
