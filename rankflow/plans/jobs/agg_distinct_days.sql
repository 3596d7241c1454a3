-- needs: rank_alignment
SELECT DISTINCT imp_date FROM rank_alignment WHERE cid_title = 'Starfall Harbor'
