SELECT *, split_part(contactfullname, ' ', 2) AS contactlastname, split_part(contactfullname, ' ', 1) AS contactfirstname
FROM order_lines_raw
