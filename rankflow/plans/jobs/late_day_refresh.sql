SELECT * FROM (VALUES ('placement_rank', CAST(20251110 AS BIGINT)), ('sales_rank', CAST(20251120 AS BIGINT)),
                      ('rank_collection', CAST(20251110 AS BIGINT)), ('rank_collection', CAST(20251120 AS BIGINT)))
       AS t(table_name, imp_date)
