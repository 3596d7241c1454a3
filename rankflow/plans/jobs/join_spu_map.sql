-- needs: join_goods_title
SELECT j.imp_date, j.goods_id, j.item_idx, j.cid, j.title, m.spu_title, coalesce(m.spu_title, j.title) AS spu
FROM join_goods_title j
LEFT JOIN spu_map m ON m.product_title = j.title
