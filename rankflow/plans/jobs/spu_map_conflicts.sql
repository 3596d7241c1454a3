SELECT product_title, list_sort(list(DISTINCT spu_title)) AS spus, CAST(count(*) AS BIGINT) AS entries
FROM spu_map
GROUP BY product_title
HAVING count(DISTINCT spu_title) >= 2
