SELECT s.game_id, s.event_id, s.season, s.primary_player_id AS shooter_player_id, sp.full_name AS shooter_name,
       s.goalie_id AS goalie_player_id, gp.full_name AS goalie_name, s.event_owner_team_id AS team_id,
       t.abbrev AS team_abbrev, t.division AS team_division, gd.game_date, s.is_goal, s.is_sog
FROM shots AS s
LEFT JOIN dim_player AS sp ON sp.player_id = s.primary_player_id
LEFT JOIN dim_player AS gp ON gp.player_id = s.goalie_id
LEFT JOIN dim_team AS t ON t.team_id = s.event_owner_team_id
LEFT JOIN (SELECT game_id, max(game_date) AS game_date FROM schedule_rows GROUP BY game_id) AS gd
       ON gd.game_id = s.game_id
