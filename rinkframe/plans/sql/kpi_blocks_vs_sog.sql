SELECT season, 'team' AS entity_type, event_owner_team_id AS entity_id, owner_strength_state,
       sum(is_blocked)::BIGINT AS blocks, sum(is_sog)::BIGINT AS sog
FROM shots
WHERE event_owner_team_id IS NOT NULL
GROUP BY season, event_owner_team_id, owner_strength_state
