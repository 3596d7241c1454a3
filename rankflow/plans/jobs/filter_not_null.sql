SELECT * FROM goods_dim WHERE title IS NOT NULL
