-- needs: placement_rank
SELECT * FROM placement_rank
