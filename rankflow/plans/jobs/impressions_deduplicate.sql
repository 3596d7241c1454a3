SELECT event_id, min(imp_hour) AS imp_hour, goods_id, item_idx, udf_kv, ei, pgid, eid, guid, event_ts, count(*) AS sends
FROM keyed_impressions
GROUP BY event_id, goods_id, item_idx, udf_kv, ei, pgid, eid, guid, event_ts
