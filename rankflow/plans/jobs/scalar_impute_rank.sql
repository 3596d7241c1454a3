-- needs: join_group_stats
SELECT *,
       coalesce(CAST(r1_operation AS DOUBLE), length / nullif(null_num, 0)) AS r1_filled,
       CAST(coalesce(r2_product_num, length) AS BIGINT) AS r2_filled
FROM join_group_stats
