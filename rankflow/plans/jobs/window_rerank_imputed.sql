-- needs: rank_alignment
SELECT imp_date, cid_title, spu, r1 FROM rank_alignment
