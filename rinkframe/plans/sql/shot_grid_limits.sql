SELECT max_x_bin, max_y_bin, center FROM limits WHERE max_x_bin IS NOT NULL OR max_y_bin IS NOT NULL
