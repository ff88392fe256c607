SELECT season, entity_id AS player_id, zone_code, score_state, penalty_type_code,
       CAST(GROUPING(zone_code, score_state, penalty_type_code) AS INTEGER) AS grouping_mask,
       count(*) FILTER (WHERE role = 'taken')::BIGINT AS taken,
       count(*) FILTER (WHERE role = 'drawn')::BIGINT AS drawn,
       (count(*) FILTER (WHERE role = 'drawn') - count(*) FILTER (WHERE role = 'taken'))::BIGINT AS net
FROM roles
WHERE entity_type = 'player'
GROUP BY GROUPING SETS (
    (season, entity_id, zone_code, score_state, penalty_type_code),
    (season, entity_id, zone_code, score_state),
    (season, entity_id, zone_code, penalty_type_code),
    (season, entity_id, zone_code),
    (season, entity_id, score_state, penalty_type_code),
    (season, entity_id, score_state),
    (season, entity_id, penalty_type_code),
    (season, entity_id)
)
