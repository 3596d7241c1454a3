-- needs: rank_collection
SELECT * FROM rank_collection
