-- needs: rank_collection
SELECT * FROM rank_collection WHERE r1_operation IS NOT NULL OR r2_product_num IS NOT NULL
