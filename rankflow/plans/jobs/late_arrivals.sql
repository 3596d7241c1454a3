SELECT CAST(strftime(event_ts, '%Y%m%d') AS BIGINT) AS event_day,
       imp_hour // 100 AS arrival_day,
       CAST(count(*) AS BIGINT) AS impressions
FROM impressions
WHERE ei = 'imp' AND pgid = 'page_goods_list_h5' AND eid = 'goods_card'
  AND CAST(strftime(event_ts, '%Y%m%d') AS BIGINT) <> imp_hour // 100
GROUP BY 1, 2
