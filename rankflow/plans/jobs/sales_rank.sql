-- needs: agg_units_sold
SELECT imp_date, cid_title, spu, tot_product_num,
       CAST(row_number() OVER (PARTITION BY imp_date, cid_title
                               ORDER BY tot_product_num DESC NULLS LAST, spu ASC NULLS FIRST) AS BIGINT) AS rank_num
FROM agg_units_sold
