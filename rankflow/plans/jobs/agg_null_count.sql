-- needs: join_group_stats
SELECT DISTINCT imp_date, cid_title, length, null_num FROM join_group_stats
