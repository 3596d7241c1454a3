-- needs: rank_alignment
WITH m AS (
  SELECT *, list_sort([r1, r2, r3])[2] AS median_rank FROM rank_alignment
), first AS (
  SELECT * FROM m
  QUALIFY row_number() OVER (PARTITION BY imp_date, cid_title, spu ORDER BY median_rank, r1 + r2 + r3, r1) = 1
)
SELECT imp_date, cid_title, spu, median_rank,
       row_number() OVER (PARTITION BY imp_date, cid_title ORDER BY median_rank, r1 + r2 + r3, r1) AS new_rank
FROM first
