-- needs: join_goods_title
SELECT title, CAST(count(DISTINCT goods_id) AS BIGINT) AS listings, CAST(count(*) AS BIGINT) AS impressions
FROM join_goods_title
WHERE title NOT IN (SELECT product_title FROM spu_map)
GROUP BY title
