-- needs: _card_impressions
SELECT c.imp_date, c.imp_hour, c.goods_id, c.item_idx, c.cid, g.title
FROM _card_impressions c
JOIN goods_dim g ON g.imp_date = c.imp_date AND g.goods_id = c.goods_id AND g.title IS NOT NULL
