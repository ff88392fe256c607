SELECT player_id, team_id, game_date, game_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY game_date DESC NULLS LAST, game_id DESC) AS rn
    FROM valid_roster
)
WHERE rn = 1
