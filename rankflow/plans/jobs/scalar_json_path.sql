SELECT imp_hour, udf_kv,
       CASE WHEN json_valid(udf_kv) THEN json_extract_string(udf_kv, '$.cur_pg.cid') END AS cid
FROM impressions
