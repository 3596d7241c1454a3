-- Goods-list card impressions with their day and content id.
SELECT imp_hour // 100 AS imp_date,
       imp_hour,
       goods_id,
       item_idx,
       CASE WHEN json_valid(udf_kv) THEN json_extract_string(udf_kv, '$.cur_pg.cid') END AS cid
FROM impressions
WHERE ei = 'imp' AND pgid = 'page_goods_list_h5' AND eid = 'goods_card'
