SELECT * FROM hit_rates
