-- needs: _card_impressions, _closing_snapshot_all
-- Row-level placement input, written as the plain chain of lookups.
SELECT c.imp_date,
       t.b_title AS cid_title,
       coalesce(m.spu_title, g.title) AS spu,
       c.item_idx,
       CAST(TRY_CAST(regexp_extract(trim(c.item_idx), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS BIGINT) + 1 AS pos
FROM _card_impressions c
JOIN goods_dim g ON g.imp_date = c.imp_date AND g.goods_id = c.goods_id AND g.title IS NOT NULL
LEFT JOIN _closing_snapshot_all t ON t.imp_date = c.imp_date AND t.cid = c.cid
LEFT JOIN spu_map m ON m.product_title = g.title
