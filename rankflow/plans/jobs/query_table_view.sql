-- needs: rank_alignment
SELECT * FROM rank_alignment WHERE cid_title = 'Starfall Harbor'
