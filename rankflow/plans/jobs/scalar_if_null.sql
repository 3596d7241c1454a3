SELECT t.title, m.spu_title, coalesce(m.spu_title, t.title) AS spu
FROM (SELECT DISTINCT title FROM goods_dim WHERE title IS NOT NULL) AS t
LEFT JOIN (SELECT DISTINCT spu_title, product_title FROM spu_map) AS m ON m.product_title = t.title
