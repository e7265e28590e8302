WITH stops AS (SELECT DISTINCT word FROM stop_words WHERE lang = 'fr'), sw AS (SELECT list(word) AS words FROM stops), n AS (SELECT DISTINCT item_name FROM eats_order_details WHERE item_name IS NOT NULL)
SELECT item_name, list_filter(regexp_extract_all(lower(coalesce(item_name, '')), '[a-z0-9_]+'), lambda x: NOT list_contains(sw.words, x)) AS filtered_tokens,
       CAST(len(list_filter(regexp_extract_all(lower(coalesce(item_name, '')), '[a-z0-9_]+'), lambda x: NOT list_contains(sw.words, x))) AS INTEGER) AS filtered_count
FROM n, sw
