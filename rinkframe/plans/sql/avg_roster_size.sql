SELECT avg(n)::DOUBLE AS avg_players_per_game
FROM (SELECT game_id, count(*) AS n FROM valid_roster GROUP BY game_id)
