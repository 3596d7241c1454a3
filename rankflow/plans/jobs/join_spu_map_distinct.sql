SELECT o.order_id, o.imp_date, o.product_title, o.product_num, m.spu_title,
       coalesce(m.spu_title, o.product_title) AS spu
FROM order_lines o
LEFT JOIN (SELECT DISTINCT spu_title, product_title FROM spu_map) AS m ON m.product_title = o.product_title
