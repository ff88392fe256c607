SELECT season, player_id, team_id, count(DISTINCT game_id)::BIGINT AS games
FROM valid_roster
GROUP BY season, player_id, team_id
