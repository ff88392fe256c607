SELECT season, goalie_player_id, sum(shots)::BIGINT AS season_shots
FROM goalie_grid
GROUP BY season, goalie_player_id
HAVING sum(shots) >= 200
