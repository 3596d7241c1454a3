WITH checked AS (
  SELECT *,
         udf_kv IS NULL OR NOT coalesce(json_valid(udf_kv), false) AS bad_json,
         item_idx IS NOT NULL
           AND TRY_CAST(regexp_extract(trim(item_idx), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) IS NULL AS bad_idx
  FROM impressions
), reasons AS (
  SELECT imp_hour, goods_id, item_idx, udf_kv, ei, pgid, eid, guid, event_ts,
         list_filter([
           CASE WHEN bad_json THEN 'udf_kv_invalid' END,
           CASE WHEN NOT bad_json AND json_extract_string(udf_kv, '$.cur_pg.cid') IS NULL THEN 'cid_missing' END,
           CASE WHEN bad_idx THEN 'item_idx_invalid' END,
           CASE WHEN goods_id IS NULL THEN 'goods_id_null' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM checked
)
SELECT * FROM reasons WHERE len(reasons) > 0
