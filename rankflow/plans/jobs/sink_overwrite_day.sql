-- needs: sales_rank
SELECT * FROM sales_rank WHERE imp_date BETWEEN 20251101 AND 20251130 AND imp_date <> 20251116
