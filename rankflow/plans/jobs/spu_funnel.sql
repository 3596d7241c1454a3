-- needs: _closing_snapshot_all, filter_paid_same_day
-- Every event and order line on its own, once for each title and family it leads to.
WITH e AS (
  SELECT row_number() OVER () AS event, imp_hour // 100 AS imp_date, goods_id, ei,
         CASE WHEN json_valid(udf_kv) THEN json_extract_string(udf_kv, '$.cur_pg.cid') END AS cid
  FROM impressions WHERE ei IN ('imp', 'clck') AND pgid = 'page_goods_list_h5' AND eid = 'goods_card'
), seen AS (
  SELECT DISTINCT e.event, e.ei, e.imp_date, t.b_title AS cid_title, coalesce(m.spu_title, g.title) AS spu
  FROM e
  JOIN goods_dim g ON g.imp_date = e.imp_date AND g.goods_id = e.goods_id AND g.title IS NOT NULL
  LEFT JOIN _closing_snapshot_all t ON t.imp_date = e.imp_date AND t.cid = e.cid
  LEFT JOIN spu_map m ON m.product_title = g.title
), sold AS (
  SELECT DISTINCT p.order_id, p.imp_date, t.b_title AS cid_title, coalesce(m.spu_title, p.product_title) AS spu,
         coalesce(p.product_num, 0) AS units, CAST(coalesce(p.product_num, 0) * p.unit_price AS DECIMAL(28, 6)) AS revenue
  FROM filter_paid_same_day p
  LEFT JOIN _closing_snapshot_all t ON t.imp_date = p.imp_date AND t.cid = p.cid
  LEFT JOIN spu_map m ON m.product_title = p.product_title
), every AS (
  SELECT imp_date, cid_title, spu, CAST(ei = 'imp' AS INT) AS views, CAST(ei = 'clck' AS INT) AS clicks, 0 AS units, 0 AS revenue FROM seen
  UNION ALL
  SELECT imp_date, cid_title, spu, 0, 0, units, revenue FROM sold WHERE spu IS NOT NULL
)
SELECT imp_date, cid_title, spu, CAST(sum(views) AS BIGINT) AS views, CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(units) AS BIGINT) AS units, CAST(sum(revenue) AS DOUBLE) AS revenue
FROM every GROUP BY imp_date, cid_title, spu
