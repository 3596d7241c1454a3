-- needs: footrule_distance
SELECT * FROM footrule_distance WHERE cid_title = 'Starfall Harbor'
