-- needs: join_full_outer_anchored
SELECT imp_date, cid_title, spu, r1_operation, r2_product_num, r3_recommendation
FROM join_full_outer_anchored
