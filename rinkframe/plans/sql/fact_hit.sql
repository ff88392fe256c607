SELECT season, game_id, event_id, sort_order, event_type, type_code, situation_code, home_team_defending_side,
       period_number, period_type, time_in_period, time_remaining, home_team_id, away_team_id,
       event_owner_team_id, primary_player_id AS hitter_player_id, secondary_player_id AS hittee_player_id,
       x, y, zone_code, home_score, away_score, source_url, ingested_at
FROM events
WHERE event_type_lc = 'hit'
