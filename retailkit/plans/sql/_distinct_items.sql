SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id) AS _rn FROM shop_order_items) WHERE _rn = 1
