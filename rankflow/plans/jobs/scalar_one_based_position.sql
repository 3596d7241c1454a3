SELECT item_idx,
       CAST(TRY_CAST(regexp_extract(trim(item_idx), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS BIGINT) + 1 AS pos
FROM (SELECT DISTINCT item_idx FROM impressions) AS d
