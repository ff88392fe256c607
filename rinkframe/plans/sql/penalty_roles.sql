SELECT season, game_id, event_id, entity_type, entity_id, role, owner_strength_state, zone_code,
       penalty_type_code, penalty_minutes
FROM (
    SELECT *, 'player' AS entity_type, primary_player_id AS entity_id, 'taken' AS role
    FROM events_with_state WHERE event_type_lc = 'penalty'
    UNION ALL
    SELECT *, 'player', secondary_player_id, 'drawn' FROM events_with_state WHERE event_type_lc = 'penalty'
    UNION ALL
    SELECT *, 'team', event_owner_team_id, 'taken' FROM events_with_state WHERE event_type_lc = 'penalty'
)
WHERE entity_id IS NOT NULL
