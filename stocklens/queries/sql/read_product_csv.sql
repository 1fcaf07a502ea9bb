SELECT * EXCLUDE (uploaded_at, header) FROM product_lines
