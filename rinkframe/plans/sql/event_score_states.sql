SELECT game_id, event_id, score_state FROM events_with_state
