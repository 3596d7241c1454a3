-- needs: rank_collection
SELECT * FROM rank_collection ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 4 NULLS FIRST
