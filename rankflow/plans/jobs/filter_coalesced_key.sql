-- needs: rank_collection
SELECT * FROM rank_collection WHERE imp_date = 20251115
