SELECT * FROM impressions
WHERE ei = 'imp' AND pgid = 'page_goods_list_h5' AND eid = 'goods_card'
