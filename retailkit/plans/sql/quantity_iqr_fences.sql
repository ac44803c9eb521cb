SELECT * FROM @quantity_fences
