-- needs: rank_collection
SELECT * FROM rank_collection
WHERE imp_date BETWEEN 20251110 AND 20251120 AND cid_title = 'Starfall Harbor'
