SELECT game_id, event_id, situation_code,
       CASE WHEN regexp_full_match(lpad(situation_code, 4, '0'), '[0-9]{4}')
            THEN CAST(substr(lpad(situation_code, 4, '0'), 1, 1) AS INTEGER) END AS away_goalie_in_net,
       CASE WHEN regexp_full_match(lpad(situation_code, 4, '0'), '[0-9]{4}')
            THEN CAST(substr(lpad(situation_code, 4, '0'), 2, 1) AS INTEGER) END AS away_skaters,
       CASE WHEN regexp_full_match(lpad(situation_code, 4, '0'), '[0-9]{4}')
            THEN CAST(substr(lpad(situation_code, 4, '0'), 3, 1) AS INTEGER) END AS home_skaters,
       CASE WHEN regexp_full_match(lpad(situation_code, 4, '0'), '[0-9]{4}')
            THEN CAST(substr(lpad(situation_code, 4, '0'), 4, 1) AS INTEGER) END AS home_goalie_in_net,
       owner_strength_state
FROM events_with_state
