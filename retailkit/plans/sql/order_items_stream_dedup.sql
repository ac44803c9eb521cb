SELECT * EXCLUDE (_rn) FROM @distinct_items
