SELECT CAST(row_number() OVER (ORDER BY shots DESC, season ASC NULLS FIRST, goalie_player_id ASC NULLS FIRST,
                               x_bin ASC NULLS FIRST, y_bin ASC NULLS FIRST) AS INTEGER) AS rank,
       season, goalie_player_id, x_bin, y_bin, shots, goals
FROM goalie_grid
ORDER BY rank
LIMIT 10
