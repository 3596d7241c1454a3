SELECT * FROM order_lines WHERE imp_date = 20251115
