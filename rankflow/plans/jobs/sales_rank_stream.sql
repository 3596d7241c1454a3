-- needs: sales_rank
SELECT * FROM sales_rank
