SELECT DISTINCT spu_title, product_title FROM spu_map
