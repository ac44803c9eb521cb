SELECT * FROM @typed_order_lines
