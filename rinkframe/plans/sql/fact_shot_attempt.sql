SELECT season, game_id, event_id, sort_order, event_type, type_code, situation_code, home_team_defending_side,
       period_number, period_type, time_in_period, time_remaining, home_team_id, away_team_id,
       event_owner_team_id, primary_player_id AS shooter_player_id, goalie_id AS goalie_player_id, x, y,
       zone_code, shot_type, reason, home_score, away_score, is_goal, is_sog, is_miss, is_blocked,
       source_url, ingested_at
FROM shots
