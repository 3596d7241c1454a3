-- needs: placement_rank
SELECT * FROM placement_rank ORDER BY imp_date NULLS FIRST, cid_title NULLS FIRST, rank_num
