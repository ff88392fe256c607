SELECT game_id, event_id, sort_order, event_type, period_number, time_in_period, event_owner_team_id
FROM events
ORDER BY game_id DESC, sort_order DESC, event_id DESC
LIMIT 20
