SELECT CAST(row_number() OVER (ORDER BY games DESC, season, player_id, team_id) AS INTEGER) AS rank,
       season, player_id, team_id, games
FROM (
    SELECT season, player_id, team_id, count(DISTINCT game_id)::BIGINT AS games
    FROM valid_roster GROUP BY season, player_id, team_id
)
ORDER BY rank
LIMIT 50
