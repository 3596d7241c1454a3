-- needs: rank_collection
SELECT * FROM rank_collection WHERE imp_date BETWEEN 20251101 AND 20251130
