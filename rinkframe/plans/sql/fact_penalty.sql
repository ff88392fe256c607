SELECT season, game_id, event_id, sort_order, event_type, type_code, situation_code, home_team_defending_side,
       period_number, period_type, time_in_period, time_remaining, home_team_id, away_team_id,
       event_owner_team_id, primary_player_id AS penalized_player_id, secondary_player_id AS drawn_by_player_id,
       x, y, zone_code, penalty_type_code, penalty_desc_key, penalty_minutes,
       CASE WHEN penalty_minutes >= 5 THEN 1 ELSE 0 END AS penalty_is_major,
       CASE WHEN penalty_minutes = 2 THEN 1 ELSE 0 END AS penalty_is_minor,
       home_score, away_score, source_url, ingested_at
FROM events
WHERE event_type_lc = 'penalty'
