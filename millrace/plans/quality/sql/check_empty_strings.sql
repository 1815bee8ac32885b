-- Names and categories that are only spaces.
SELECT id, last_update, 'name' AS column_name, length(name)::INTEGER AS raw_length
FROM product_feed
WHERE trim(name, ' ') = ''
UNION ALL
SELECT id, last_update, 'category', length(category)::INTEGER FROM product_feed WHERE trim(category, ' ') = ''
