SELECT * FROM spu_map
