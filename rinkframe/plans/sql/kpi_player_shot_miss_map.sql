SELECT * FROM miss_map
