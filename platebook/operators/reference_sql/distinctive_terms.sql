WITH stops AS (SELECT DISTINCT word FROM stop_words WHERE lang = 'fr'), toks AS (
  SELECT export_id, unnest(regexp_extract_all(lower(coalesce(item_name, '')), '[a-z0-9_]+')) AS token FROM eats_order_details
), cloud AS (
  SELECT export_id, token, count(*) AS occurrences FROM toks
  WHERE token NOT IN (SELECT word FROM stops) AND regexp_matches(token, '^[a-z]') AND length(token) > 3
  GROUP BY 1, 2
), n AS (SELECT count(DISTINCT export_id) AS n FROM eats_order_details),
df AS (SELECT token, count(*) AS df FROM cloud GROUP BY token),
s AS (SELECT c.export_id, c.token, c.occurrences, c.occurrences * ln(n.n / df.df) AS score FROM cloud c JOIN df USING (token), n),
r AS (SELECT *, row_number() OVER (PARTITION BY export_id ORDER BY score DESC, token COLLATE "binary") AS rank FROM s)
SELECT export_id, CAST(rank AS INTEGER) AS rank, token, occurrences, score FROM r WHERE rank <= 10
