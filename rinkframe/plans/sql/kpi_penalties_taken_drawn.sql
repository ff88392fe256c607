SELECT season, entity_type, entity_id, role, owner_strength_state, zone_code, penalty_type_code,
       penalty_minutes, count(*)::BIGINT AS penalties
FROM roles
GROUP BY season, entity_type, entity_id, role, owner_strength_state, zone_code, penalty_type_code, penalty_minutes
