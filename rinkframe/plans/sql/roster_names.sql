SELECT game_id, CAST(spot_index AS INTEGER) AS spot_index, player_id, first_name, last_name FROM candidates
