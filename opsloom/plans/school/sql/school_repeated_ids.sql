SELECT * FROM {{school_ids}} WHERE row_count > 1
