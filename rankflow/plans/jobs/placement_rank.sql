-- needs: agg_weighted_position
SELECT imp_date, cid_title, spu, new_item_idx,
       CAST(row_number() OVER (PARTITION BY imp_date, cid_title
                               ORDER BY new_item_idx ASC NULLS FIRST, spu ASC NULLS FIRST) AS BIGINT) AS rank_num
FROM agg_weighted_position
